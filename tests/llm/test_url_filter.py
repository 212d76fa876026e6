"""Check sweep-based URL rule matching against a brute-force search. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from oddhours.llm import queries, queries_sql
from oddhours.llm.url_filter import canonical_address, apply_url_rules
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import assert_matches_sql, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, action string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?x=/a",
    "http://a.b#/a",
    "x://É.b/a://b.a/",
    "h://.b/",
]


def find_best_matching_rule(host, path, rules):
    matching_rules = [
        (len(domain + prefix), len(domain), action, domain + prefix)
        for domain, prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matching_rules, default=("allow", None))[-2:]


def brute_force_url_filter(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    canonical_host, _, canonical_path = canonical_address(host + path).partition("/")
    verdict, rule = find_best_matching_rule(host, path, rules)
    return (
        host,
        path,
        rule,
        *(
            (verdict, rule)
            if rule
            else find_best_matching_rule(canonical_host, f"/{canonical_path}", rules)
        ),
    )


@pytest.mark.parametrize(
    "address, canonical",
    [
        ("", "/"),
        ("a.b", "a.b/"),
        ("a.b/x/y.html", "a.b/x/y.html"),
        ("me:word@you@a.b..:8080/x/", "a.b/x/"),
        ("[::1]:80//x/./y/../z", "[::1]/x/z"),
        ("a.b/../../x/%2e%2E", "a.b/"),
        ("a.b/%64e+%/%C3%A9%FF", "a.b/de+%/é\ufffd"),
    ],
)
def test_canonicalizes_addresses(address, canonical):
    assert canonical_address(address) == canonical


def test_non_canonical_urls_do_not_bypass_block_rules(spark):
    rules_df = create_small_dataframe(
        spark, [("a.b", "/", "block"), ("c", "/x/", "block")], RULES
    )
    rule_by_url = dict.fromkeys(
        ["h://a.b", "h://a.b:80/", "h://w.a.b./", "h://me@a.b/"], "a.b/"
    )
    rule_by_url |= dict.fromkeys(
        ["h://c/%78/", "h://c//x/", "h://c/y/../x/z"], "c/x/"
    ) | {"h://a.b@c/": None}
    verdicts_df = apply_url_rules(
        create_small_dataframe(spark, enumerate(rule_by_url), PAGES), rules_df
    )
    expected = [
        (page_id, None, "block" if rule else "allow", rule)
        for page_id, rule in enumerate(rule_by_url.values())
    ]
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict", "decided_by")
        == expected
    )


@pytest.mark.parametrize("slabs", [1, 7, 300])
def test_verdicts_match_brute_force_regardless_of_partitioning(spark, slabs):
    rng = random.Random(slabs)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "é", "😀", "\uffee"],
                k=rng.randint(1, max_labels),
            )
        )

    def generate_path(max_length):
        return (
            "".join(["/", *rng.choices("/ab.", k=rng.randrange(max_length))])
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (generate_host(3), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        *EDGE_CASE_URLS,
        f"http://{'a.' * 3000}b/{'a' * 50_000}",
        *["https://a.b/a/"] * 300,
    ]
    urls += [
        f"https://{generate_host(4)}{generate_path(7)}{rng.choice(['', '?q=/b', '#top'])}"
        for _ in range(700)
    ]
    verdicts_df = apply_url_rules(
        create_small_dataframe(spark, enumerate(urls), PAGES),
        create_small_dataframe(spark, rules, RULES),
        slabs=slabs,
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *brute_force_url_filter(url, rules))
        for page_id, url in enumerate(urls)
    ]


def test_handles_edge_case_rules_and_pages(spark):
    rules = [
        ("A.b", None, "allow"),
        ("c", "/", "allow"),
        ("c", "/", "block"),
        (None, "/", "allow"),
        ("d", "/", "skip"),
    ]
    pages_df = create_small_dataframe(
        spark,
        [(None, "h://a.b"), (1, "h://c/"), (1, "h://c/"), (2, "h://d/"), (3, None)],
        PAGES,
    )
    pages_df = pages_df.withColumns(
        {
            name: F.lit("unrelated")
            for name in ("host", "path", "rule", "verdict", "address")
        }
    )
    verdicts_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULES), default="block"
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (None, "a.b", "allow"),
        *[(1, "c/", "block")] * 2,
        (2, None, "block"),
        (3, None, "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_small_dataframe(spark, [(1, "h://a/")], PAGES)
    rules_df = create_small_dataframe(spark, [("a", "/", "block")], RULES)
    assert collect_sorted_rows(apply_url_rules(pages_df, rules_df.limit(0))) == [
        (1, "a", "/", None, "allow", None)
    ]
    assert collect_sorted_rows(apply_url_rules(pages_df.limit(0), rules_df)) == []


def test_url_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )
