"""DuckDB reference queries for results expressible in SQL, using simpler algorithms than the operators."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, item_id::VARCHAR AS item_id, is_item, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
),
docs AS (FROM texts WHERE NOT is_item),
following AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row, item_id, is_item, unnest(words) AS word, unnest(range(len(words))) AS first FROM texts)
),
windows AS (
    SELECT DISTINCT item_id, len(ahead) AS size, ahead AS phrase
    FROM following WHERE is_item AND (size = 10 OR first = 0)
),
phrases AS (
    SELECT row, first, ahead[:size] AS phrase
    FROM following JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead) WHERE NOT is_item
),
hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row, item_id, unnest(range(first, first + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.row = hits.row
"""

# Computes the ``perplexity_scores`` columns that do not depend on word classes. A space represents the end token.
UNIGRAM_SCORES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(crc32(doc_id::VARCHAR) % 10 = 0, true) AS held_out,
           list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ' ') AS tokens
    FROM documents
),
tokens AS (SELECT row, doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT tokens FROM totals) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.1) / (SELECT tokens + 0.1 * (types + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
"""
