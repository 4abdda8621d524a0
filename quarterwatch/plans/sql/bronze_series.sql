SELECT source_url,
       nullif(cells[list_position(header, 'series_id')], '') AS series_id,
       nullif(cells[list_position(header, 'sector_code')], '') AS sector_code,
       nullif(cells[list_position(header, 'class_code')], '') AS class_code,
       nullif(cells[list_position(header, 'measure_code')], '') AS measure_code,
       nullif(cells[list_position(header, 'duration_code')], '') AS duration_code,
       nullif(cells[list_position(header, 'seasonal')], '') AS seasonal,
       nullif(cells[list_position(header, 'base_year')], '') AS base_year,
       nullif(cells[list_position(header, 'begin_year')], '') AS begin_year,
       nullif(cells[list_position(header, 'begin_period')], '') AS begin_period,
       nullif(cells[list_position(header, 'end_year')], '') AS end_year,
       nullif(cells[list_position(header, 'end_period')], '') AS end_period
FROM delimited_lines
WHERE file_name = 'pr.series' AND line_number > 1
