WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           strlen(payload) >= 1000 AND page_id < latest AS revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisit, 'revisit', 'response') AS record_type, if(revisit, latest, NULL) AS refers_to
FROM payloads
