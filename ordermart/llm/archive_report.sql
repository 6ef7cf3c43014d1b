-- What the archives must say about each page, without writing them.
WITH payloads AS (
    SELECT page_id, strlen(ifnull(html, '')) AS payload_bytes, sha256(ifnull(html, '')) AS payload_digest FROM pages
),
held AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS holder FROM payloads
)
SELECT
    * EXCLUDE (holder),
    if(holder = page_id, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to
FROM held
