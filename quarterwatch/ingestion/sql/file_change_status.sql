SELECT m.*, v.source_modified_at AS previous_modified_at,
       CASE WHEN v.source_modified_at IS NULL THEN 'NEW'
            WHEN m.source_modified_at > v.source_modified_at THEN 'UPDATED'
            WHEN m.source_modified_at <= v.source_modified_at THEN 'UNCHANGED'
            ELSE 'UNKNOWN' END AS change_type
FROM listing_manifest m
LEFT JOIN latest_successful_versions v ON v.source_url = m.source_url
