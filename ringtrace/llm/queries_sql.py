"""DuckDB reference queries for testing the corpus queries that can be fully expressed in SQL.

They use all-pairs comparisons, so they are only suitable for small tables.
"""

from ringtrace.functions.columns import to_sql_list
from ringtrace.llm.queries import BLOCKED_TOPICS, SITE_RULES

_ALPHABETS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ALPHABETS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
sites AS (
    SELECT row_no, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM urls, (VALUES {to_sql_list(map(str, SITE_RULES.items()))}) AS rules(rule, verdict)
    WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
      AND starts_with(path, substr(rule, strpos(rule, '/')))
    GROUP BY row_no),
topics AS (
    SELECT row_no, '*^' || arg_max(word, (length(word), word)) || '^*' AS topic
    FROM urls, unnest({list(BLOCKED_TOPICS)}) AS words(word)
    WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    GROUP BY row_no)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(topic IS NULL, 'allow', 'block')) AS verdict,
       coalesce(rule, topic) AS pattern
FROM urls LEFT JOIN sites USING (row_no) LEFT JOIN topics USING (row_no)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ALPHABETS}), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n : n + 4], ' ')
                                    FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT src, dst
    FROM overlap JOIN sizes one ON one.doc_id = src JOIN sizes other ON other.doc_id = dst
    WHERE 100 * shared >= 75 * (one.size + other.size - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = reached)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
