SELECT source_url,
       nullif(cells[list_position(header, 'series_id')], '') AS series_id,
       nullif(cells[list_position(header, 'year')], '') AS year,
       nullif(cells[list_position(header, 'period')], '') AS period,
       nullif(cells[list_position(header, 'value')], '') AS value,
       nullif(cells[list_position(header, 'footnote_codes')], '') AS footnote_codes
FROM delimited_lines
WHERE file_name = 'pr.data.0.Current' AND line_number > 1
