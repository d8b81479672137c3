"""DuckDB SQL for the queries whose whole result SQL can state; the tests compare the two."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER equal, page_id), NULL) AS original
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to, nullif(url, '') AS url
FROM linked"""
