SELECT source_url, source_modified_at,
       min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at,
       source_modified_at = max(source_modified_at) OVER (PARTITION BY source_url) AS is_newest
FROM listing_entries
WHERE source_modified_at IS NOT NULL
GROUP BY source_url, source_modified_at
