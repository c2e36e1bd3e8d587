"""Reference SQL for the corpus queries expressible in DuckDB, without hashed keys or prefilters."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SUBSTRING_DEDUP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS.format("text")} AS words FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (
        SELECT * FROM judged
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc)
"""

_TRIMMED = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

LINE_DEDUP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, {_LOWER.format(_TRIMMED)} AS key
    FROM (SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) place FROM texts)
), common AS (
    SELECT key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT key, doc_id FROM lines WHERE length(key) >= 20)
    GROUP BY key HAVING count(*) >= 3
), judged AS (
    SELECT lines.*, common.key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM lines LEFT JOIN common ON lines.key = common.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc, doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS.format(_LOWER.format("text"))} AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 4
), sizes AS (
    SELECT doc, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc) GROUP BY doc
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc AS one, b.doc AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reached(doc, member) AS (
    SELECT doc, doc FROM texts UNION SELECT doc, other FROM reached JOIN links ON member = one
)
SELECT texts.doc_id, size AS n_shingles, min(members.doc_id) AS component_id,
       count(*) AS component_size
FROM texts JOIN sizes USING (doc) JOIN reached USING (doc)
JOIN texts members ON member = members.doc
GROUP BY texts.doc, texts.doc_id, size
"""

EXACT_DEDUP = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, row_number() OVER ranked = 1 AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') bare FROM documents)
WINDOW ranked AS (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.place, q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

_ASSIGNED = """assigned_{round} AS MATERIALIZED (
    SELECT place, cluster, sum((x - c) * (x - c)) AS distance
    FROM components JOIN centroids_{round} USING (axis) GROUP BY place, cluster
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)"""

_MOVED = """centroids_{next} AS MATERIALIZED (
    SELECT cluster, axis, coalesce((total - (total % size + size) % size) // size, c) AS c
    FROM centroids_{round} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS size
        FROM assigned_{round} JOIN components USING (place) GROUP BY cluster, axis
    ) USING (cluster, axis)
)"""

_ROUNDS = ", ".join(
    f"{_ASSIGNED}, {_MOVED}".format(round=i, next=i + 1) for i in range(3)
)

CENTROID_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS v,
           row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, v) AS place
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS (
    SELECT place, generate_subscripts(v, 1) AS axis, unnest(v) AS x FROM vectors
), centroids_0 AS (
    SELECT (place - 1)::INT AS cluster, axis, x AS c FROM components WHERE place <= 16
), {_ROUNDS}, {_ASSIGNED.format(round=3)}, digests AS (
    SELECT cluster, sha256(string_agg(c::TEXT, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster
)
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN vectors USING (place) JOIN digests USING (cluster)
"""

INFILLED_TEXTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256(concat('7:', doc_id)), 1 + 8 * i, 8))::BIGINT
            FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

EMBEDDING_DEDUP = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    FROM vectors
    WHERE vec_id IS NOT NULL AND len([x FOR x IN v IF isfinite(x)]) = len(v)
      AND len([x FOR x IN v IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.place, b.place AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.place != b.place
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), components (place, component_id) USING KEY (place) AS (
    SELECT place, vec_id FROM vectors
    UNION ALL
    SELECT other, min(c.component_id)
    FROM components c JOIN links USING (place)
    JOIN recurring.components known ON known.place = other
    WHERE c.component_id < known.component_id GROUP BY other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.place = vectors.place) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN components USING (place)
"""
