-- The data lines of every good fetch of a data file.
SELECT source_url, fetch_id, released_at,
       nullif(cells[list_position(header, 'series_id')], '') AS series_id,
       nullif(cells[list_position(header, 'year')], '') AS year,
       nullif(cells[list_position(header, 'period')], '') AS period,
       nullif(cells[list_position(header, 'value')], '') AS value,
       nullif(cells[list_position(header, 'footnote_codes')], '') AS footnote_codes
FROM (SELECT * EXCLUDE (lines), string_split(unnest(lines[2:]), chr(9)) AS cells
      FROM fetched_copies WHERE file_name = 'pr.data.0.Current')
