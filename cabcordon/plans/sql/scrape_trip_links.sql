SELECT page_id, href FROM links
