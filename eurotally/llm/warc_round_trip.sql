-- Of the pages with one payload of 1,000 bytes or more, that with the largest id is the response.
WITH kept AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), NULL) AS kept_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(nullif(kept_id, page_id) IS NULL, 'response', 'revisit') AS record_type,
       nullif(kept_id, page_id) AS refers_to, CAST(NULL AS VARCHAR) AS error
FROM kept
