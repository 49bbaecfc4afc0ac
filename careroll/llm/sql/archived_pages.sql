WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS size,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, size AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INT + 1]
        FOR n IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to,
    -- A block is 87 bytes of HTTP head, the framed chunks of 4,096 bytes, and 5 bytes to end them.
    if(page_id = original, ceil((
        87 + size + 8 * (size // 4096) + if(size % 4096 = 0, 0, len(hex(size % 4096)) + 4) + 5
    ) / 16384), 1)::INT AS segments,
    'ok' AS status
FROM payloads
