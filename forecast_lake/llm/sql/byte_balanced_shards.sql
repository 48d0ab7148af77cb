-- Each document's place in 16 contiguous shards, by the byte at which its middle lies.
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), placed AS (
    SELECT *,
        (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_offset,
        ((2 * byte_offset + size) * 16 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
