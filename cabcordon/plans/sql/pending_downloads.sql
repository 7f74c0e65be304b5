SELECT filename, min(href) AS href
FROM links ANTI JOIN landed_files USING (filename)
WHERE filename <> ''
GROUP BY filename
