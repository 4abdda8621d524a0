SELECT d.base_url, v.*
FROM latest_successful_versions v
JOIN download_decisions d ON v.source_url = d.base_url || v.file_name
WHERE NOT stopped AND v.source_url NOT IN (SELECT source_url FROM listing_manifest)
