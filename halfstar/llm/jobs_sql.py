"""Brute-force DuckDB reference queries for the corpus jobs, limited to columns expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWER = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# The closest approximation of Unicode case and compatibility folding available in DuckDB.
_CASE_FOLDED = "replace(lower(nfc_normalize(text)), 'ß', 'ss')"
_CJK_SPACED = rf"regexp_replace({_CASE_FOLDED}, '[\p{{Han}}\p{{Hiragana}}\p{{Katakana}}ー]', ' \0 ', 'g')"
_WORDS = rf"regexp_extract_all({_CJK_SPACED}, '[\pL\pN]+')"
_SHINGLES = "[array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]"

BENCHMARK_LEAKS = f"""
WITH worded AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 5) AS width
    FROM benchmark
    WHERE len(words) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles
    FROM (SELECT DISTINCT item_id, unnest({_SHINGLES}) AS run FROM worded)
), runs AS (
    SELECT DISTINCT doc_id, unnest({_SHINGLES}) AS run
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents), (SELECT DISTINCT width FROM worded)
)
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM runs JOIN items USING (run)
GROUP BY doc_id, item_id, n_shingles
HAVING containment >= 0.8
"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector) AS score
    FROM usable q JOIN usable v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER nearest_first AS rank, vec_id, score
FROM scored
WINDOW nearest_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""

# DuckDB has no built-in crc32, so it must be registered on the connection as a UDF.
WORD_LIKELIHOODS = rf"""
WITH words AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM words WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0) AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    fsum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
FROM words LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

SECRET_COUNTS = r"""
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            whole,
            '(?i:password|passwd|secret|token|api_?key)["\x27]? *[:=] *["\x27]?([\w+/.=-]+)',
            1
        ) AS assigned,
        regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS key_ids,
        regexp_extract_all(whole, '[0-9a-f]+') AS hex_runs
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
)
SELECT doc_id,
    len([x FOR x IN assigned IF len(x) >= 6]) AS n_assign,
    len([x FOR x IN key_ids IF len(x) >= 20]) AS n_access,
    len([x FOR x IN hex_runs IF len(x) >= 24]) AS n_hex
FROM matches
"""

LICENCE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS first,
        unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM texts
), found AS (
    SELECT doc_id, start, CASE
        WHEN first || ' ' || second = 'cc by' THEN 'cc-by'
        WHEN first || ' ' || second || ' ' || third = 'general public license' THEN 'gpl'
        WHEN first || ' ' || second || ' ' || third = 'all rights reserved' THEN 'reserved'
    END AS label
    FROM places
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""


def _cluster_assignment_cte(step: int) -> str:
    return f"""
    members_{step} AS MATERIALIZED (
        SELECT vec_id, point, cluster,
            list_sum([(x - centroid[n]) * (x - centroid[n]) FOR x, n IN point]) AS distance
        FROM points, centroids_{step}
        QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
    )"""


def _centroid_update_cte(step: int) -> str:
    return f"""
    centroids_{step + 1} AS MATERIALIZED (
        SELECT cluster, coalesce(mean, centroid) AS centroid
        FROM centroids_{step} LEFT JOIN (
            SELECT cluster,
                list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY place) AS mean
            FROM (
                SELECT cluster, place, sum(point[place]) AS total, count(*) AS n
                FROM members_{step}, range(1, 65) AS places(place)
                GROUP BY cluster, place
            )
            GROUP BY cluster
        ) USING (cluster)
    )"""


EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id), embedding) AS row_no, vec_id,
        [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), centroids_0 AS (
    SELECT (row_no - 1)::INTEGER AS cluster, point AS centroid FROM points WHERE row_no <= 8
), {"".join(f"{_cluster_assignment_cte(step)}, {_centroid_update_cte(step)}," for step in range(10))} {_cluster_assignment_cte(10)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members_10 JOIN centroids_10 USING (cluster)
"""

LINE_REPORT = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines,
        string_split({_ASCII_LOWER}, chr(10)) AS lowered
    FROM documents
), keyed AS (
    SELECT row_no, doc_id, unnest(range(len(lines))) AS line_no, unnest(lines) AS line,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM texts
), common AS (
    SELECT key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""
