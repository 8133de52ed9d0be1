WITH payloads AS (
    SELECT page_id, payload, sha1(payload) AS hex_digest, min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(hex_digest, digit // 4 * 5 + 1, 5))::INT >> (15 - digit % 4 * 5)) % 32 + 1
        ]
        FOR digit IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
