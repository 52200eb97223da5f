"""Brute-force reference implementations of selected corpus jobs in DuckDB SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""

# The columns of language_model_scores that don't depend on learned weights.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ), ' end')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out FROM documents)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
