SELECT base_url, file_name, source_url, source_modified_at
FROM listing_entries
WHERE page_id IN (
    SELECT page_id FROM listing_pages
    QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY fetched_at DESC, page_id DESC) = 1
)
