-- The first page of each payload is its response. Five hex digits make four base32 digits.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((CAST('0x' || substr(hex, 1 + i // 4 * 5, 5) AS BIGINT) >> (15 - i % 4 * 5)) & 31),
            1)
        FOR i IN range(32)], '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
