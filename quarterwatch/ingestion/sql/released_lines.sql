-- The raw observations that an ingestion run brings, without the time at which it loaded them.
SELECT series_id, year, period, value, footnote_codes, source_url, source_modified_at AS released_at
FROM bronze_observations
JOIN download_attempts USING (source_url)
