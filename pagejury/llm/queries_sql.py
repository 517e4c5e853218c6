"""DuckDB equivalents of the queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 1000 AND page_id < latest, latest, NULL) AS refers_to
FROM payloads"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n_shingles, min(node) AS component_id,
       (SELECT count(*) FROM links WHERE one = sizes.doc_id) AS n_links, min(node) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY sizes.doc_id, n_shingles"""

NEAREST_SIGN_CODES = """
WITH signs AS (
    SELECT vec_id, array_to_string(list_transform(embedding, lambda x: (x > 0)::INT), '') AS bits
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
), codes AS (
    SELECT vec_id, rpad(bits, ((len(bits) + 7) // 8 * 8)::INT, '0') AS code FROM signs
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id, hamming(q.code, r.code)::INT AS distance
    FROM codes q JOIN codes r ON len(q.code) = len(r.code) WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10"""
