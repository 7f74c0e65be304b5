WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER by_rank AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER by_rank = 1 AS kept, sha256(content) AS text_sha256
FROM squeezed
WINDOW copies AS (PARTITION BY content), by_rank AS (PARTITION BY content ORDER BY characters DESC, doc_id NULLS LAST)
