SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to, url
FROM (
    SELECT page_id,
        replace(replace(replace(replace(coalesce(url, 'about:blank'),
            ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A') AS url,
        strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS original,
        payload_bytes >= 1000 AND page_id < original AS is_revisit
    FROM pages
)
