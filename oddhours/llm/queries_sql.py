"""DuckDB queries for the reports expressible in SQL. They compare all pairs, so they only suit small tables."""

_LOWERCASE_SQL_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWERCASE_SQL_TEMPLATE.format("text")

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
spans AS (SELECT item_id, words, least(len(words), 13) AS span FROM items WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, span,
        unnest([array_to_string(words[i : i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM spans
),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - span + 2)) AS start,
        unnest([array_to_string(words[i : i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT span) FROM spans)) AS span FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + span)) AS word
          FROM doc_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) LEFT JOIN sizes USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(host, path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
        {_LOWERCASE_SQL_TEMPLATE.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
segmented AS (
    SELECT *, string_split(url_decode(regexp_replace(path, '%[89a-fA-F][0-9a-fA-F]', '_', 'g')), '/') AS segments
    FROM urls
),
spellings AS (
    SELECT row_no, true AS as_written, host, path FROM urls
    UNION ALL
    SELECT row_no, false, rtrim(regexp_replace(string_split(host, '@')[-1], ':[0-9]*$', ''), '.'),
        list_reduce(segments, lambda kept, segment: CASE
            WHEN segment = '..' THEN regexp_replace(kept, '/[^/]*$', '')
            WHEN segment IN ('', '.') THEN kept
            ELSE kept || '/' || segment
        END) || if(segments[-1] IN ('', '.', '..'), '/', '')
    FROM segmented
),
winners AS (
    SELECT row_no, as_written, action, rules.host || rules.path AS decided_by
    FROM spellings AS url
    JOIN rules ON ends_with('.' || url.host, '.' || rules.host) AND starts_with(url.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY as_written DESC, length(decided_by) DESC) = 1
)
SELECT page_id, host, path, if(as_written, decided_by, NULL) AS rule, coalesce(action, 'allow') AS verdict, decided_by
FROM urls LEFT JOIN winners USING (row_no)
"""
