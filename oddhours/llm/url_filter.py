"""Filter URLs against allow and block rules using a sort-merge range join.

A rule consists of a host, which also matches its subdomains, and a path prefix. With the host labels reversed, the
rule ``example.net``, ``/en/`` has the sort key ``net.example//en/``, and all keys with that prefix form a contiguous
interval. A URL has one key for its host and each parent domain. Prefix intervals are either nested or disjoint, so a
sweep in key order only needs a stack of open intervals, with the longest matching rule on top.

Each URL is looked up in both its raw and canonical forms, so a port, trailing dot or percent-encoded character cannot
bypass the rules.

Neither side of the join has to be small. Keys are range-partitioned into buckets (``slabs``) using sampled boundaries,
each rule is replicated to every bucket its interval overlaps, and each distinct URL is evaluated once. This spreads
a hot host across many buckets.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.llm.batches import make_arrow_udf, map_texts, sanitize_text
from oddhours.llm.hot_keys import aggregate_for_skew_join
from oddhours.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PORT_PATTERN = re.compile(r":[0-9]*+\Z")
_SAMPLED_KEYS_PER_BUCKET = 32
_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 20_000
_MAX_BOUNDARY_CHARS = 200
_MATCHES_SCHEMA = (
    "point struct<address: string, as_written: boolean>, "
    "rank struct<length: int, host_length: int, action: string, rule: string>"
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    id_column: str = "page_id",
    slabs: int | None = None,
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by`` for each ``url`` in ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows and null ids are
    preserved, and other columns are ignored.

    ``rules`` has the columns ``host``, ``path`` and ``action``. The longest matching rule takes precedence, with ties
    broken by the longer host, then by block over allow. A null path matches every path. Rules with no host, or with
    an action other than allow or block, are ignored.

    ``rule`` is the best match for the raw URL. If there is none, the verdict falls back to the best match for its
    :func:`canonical_address`, and then to ``default``. ``decided_by`` is the rule applied, whichever form it matched.
    """
    spark = pages.sparkSession
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    parsed = parsed.withColumn("address", F.concat("host", "path"))

    intervals = _build_rule_intervals(rules)
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    points = materialize(
        _build_lookup_points(parsed.select("address").distinct(), depths)
    )
    slabs = slabs or min(
        _BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_BUCKETS,
    )

    combined = intervals.drop("depth").unionByName(points, allowMissingColumns=True)
    bucketed = combined.withColumn(
        "slabs", _assign_range_buckets(_sample_bucket_boundaries(points, slabs))
    )
    bucketed = bucketed.select(F.explode("slabs").alias("slab"), "key", "point", "rank")
    matches = bucketed.repartition("slab").sortWithinPartitions(
        "slab", "key", "point", "rank"
    )
    matches = matches.mapInArrow(_sweep_line_join, _MATCHES_SCHEMA).select(
        "point.*", "rank"
    )

    raw_match = F.max(F.when(F.col("as_written"), F.col("rank")))
    effective_match = F.coalesce(raw_match, F.max("rank"))
    best_matches = aggregate_for_skew_join(
        matches, "address", raw_match.alias("winner"), effective_match.alias("decisive")
    )
    return parsed.join(best_matches, "address", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        F.coalesce("decisive.action", F.lit(default)).alias("verdict"),
        F.col("decisive.rule").alias("decided_by"),
    )


def canonical_address(address: str) -> str:
    """Strip user info, port and trailing dots, percent-decode the path, and collapse its slashes and dot segments."""
    authority, _, path = address.partition("/")
    host = _PORT_PATTERN.sub("", authority.rpartition("@")[2]).rstrip(".")
    segments = unquote(path).split("/")
    normalized_segments = []
    for segment in segments:
        if segment == "..":
            del normalized_segments[-1:]
        elif segment not in ("", "."):
            normalized_segments.append(segment)
    if segments[-1] in ("", ".", ".."):
        normalized_segments.append("")
    return "/".join([host, *normalized_segments])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _sort_key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), "path").alias("key")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's sort ``key``, precedence (``rank``) and number of host labels (``depth``)."""
    valid_rules = rules.filter(
        (F.col("host") != "")
        & ~F.col("host").contains("/")
        & F.col("action").isin(ALLOW, BLOCK)
    )
    valid_rules = valid_rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "action",
    )
    rule = F.concat("host", "path")
    rank = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "action",
        rule.alias("rule"),
    )
    labels = _reversed_labels()
    return valid_rules.distinct().select(
        _sort_key(labels), rank.alias("rank"), F.size(labels).alias("depth")
    )


def _build_lookup_points(addresses: DataFrame, depths: list[int]) -> DataFrame:
    """Build lookup keys for the raw and canonical forms of each address, one per host depth used by the rules."""
    canonical = map_texts(
        "address",
        lambda batch: pa.array(map(canonical_address, batch.to_pylist())),
        "string",
    )
    host = F.substring_index("spelling", "/", 1)
    labels = _reversed_labels()
    point = F.struct(
        "address", (F.col("spelling") == F.col("address")).alias("as_written")
    )
    return (
        addresses.withColumn("canonical", canonical)
        .withColumn(
            "spelling", F.explode(F.array_distinct(F.array("address", "canonical")))
        )
        .withColumns({"host": host, "path": F.substr("spelling", F.length(host) + 1)})
        .withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
        .filter(F.col("depth") <= F.size(labels))
        .select(_sort_key(F.slice(labels, 1, F.col("depth"))), point.alias("point"))
    )


def _sample_bucket_boundaries(points: DataFrame, slabs: int) -> list[str]:
    """Sample boundary keys for roughly equal-sized buckets. They affect load balancing only, not the result."""
    hashed_keys = points.select(
        F.xxhash64("key").alias("draw"),
        F.left("key", F.lit(_MAX_BOUNDARY_CHARS)).alias("key"),
    )
    sample = sorted(
        row.key
        for row in hashed_keys.orderBy("draw")
        .limit(_SAMPLED_KEYS_PER_BUCKET * slabs)
        .collect()
    )
    return sorted(set(sample[:: max(len(sample) // slabs, 1)]))


def _assign_range_buckets(boundaries: list[str]) -> Column:
    """Return each row's bucket ids: one for a point, or every overlapping bucket for an interval."""

    def find_buckets(key: str, is_interval: bool) -> list[int]:
        first = bisect_right(boundaries, key)
        last = (
            bisect_right(boundaries, key, key=lambda boundary: boundary[: len(key)])
            if is_interval
            else first
        )
        return list(range(first, last + 1))

    def bucketize_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for keys, is_interval in batches:
            yield pa.array(
                map(find_buckets, keys.to_pylist(), is_interval.to_pylist()),
                pa.list_(pa.int32()),
            )

    return make_arrow_udf(bucketize_batches, "array<int>")(
        "key", F.col("rank").isNotNull()
    )


def _sweep_line_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each point to its innermost interval. Input must be sorted by bucket and key, intervals before points."""
    stack, current_bucket = [], None
    for batch in batches:
        points, ranks = [], []
        for bucket, key, point, rank in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if bucket != current_bucket:
                stack, current_bucket = [], bucket
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rank is not None:
                stack.append((key, rank))
            elif stack:
                points.append(point)
                ranks.append(stack[-1][1])
        columns = [
            pa.array(points, batch["point"].type),
            pa.array(ranks, batch["rank"].type),
        ]
        yield pa.record_batch(columns, ["point", "rank"])
