"""DuckDB reference implementations of the text queries expressible in SQL. Written for readability, not speed."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
    WINDOW copies AS (PARTITION BY lowered)"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE
    words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    sets AS (
        SELECT doc_id, if(len(w) < 2, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS shingles
        FROM words),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
    SELECT doc_id, max(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sets JOIN reach USING (doc_id) GROUP BY doc_id"""

_INTEGER_VECTORS = """(
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""

HARD_NEGATIVES = f"""
    WITH labelled AS (FROM {_INTEGER_VECTORS} WHERE label IS NOT NULL),
    scored AS (
        SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS is_same,
               list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.vector, r.vector)])::BIGINT AS score
        FROM labelled a JOIN labelled r ON a.vec_id <> r.vec_id WHERE a.vec_id % 50 = 0),
    positives AS (
        FROM scored WHERE is_same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, p.vec_id AS positive_id,
           (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
           n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scored n USING (anchor_id)
    WHERE NOT n.is_same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score QUALIFY rank <= 3"""


def _nearest_entry_sql(codebooks: str) -> str:
    return f"""(
        SELECT vec_id, label, part, piece, entry,
               list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(piece, centre)]) AS distance
        FROM pieces JOIN {codebooks} USING (part)
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _update_codebooks_sql(codebooks: str) -> str:
    return f"""(
        SELECT part, entry, coalesce(mean, centre) AS centre FROM {codebooks} LEFT JOIN (
            SELECT part, entry, list(component ORDER BY place) AS mean
            FROM (SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS component
                  FROM (SELECT *, unnest(piece) AS x, generate_subscripts(piece, 1) AS place FROM {_nearest_entry_sql(codebooks)})
                  GROUP BY ALL)
            GROUP BY ALL) USING (part, entry))"""


VECTOR_CODES = f"""
    WITH pieces AS (
        SELECT vec_id, label, part, vector[part * len(vector) // 16 + 1 : (part + 1) * len(vector) // 16] AS piece
        FROM {_INTEGER_VECTORS}, range(16) AS parts(part)),
    untrained AS (
        SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, piece AS centre
        FROM pieces QUALIFY entry < 64),
    halfway AS {_update_codebooks_sql("untrained")},
    trained AS {_update_codebooks_sql("halfway")}
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
           (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
           (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM trained)
               AS codebooks_sha256
    FROM {_nearest_entry_sql("trained")} GROUP BY vec_id, label"""
