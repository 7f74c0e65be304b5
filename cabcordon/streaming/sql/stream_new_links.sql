SELECT filename, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT page_id) AS page_count
FROM links ANTI JOIN landed_files USING (filename)
WHERE filename <> ''
GROUP BY filename
