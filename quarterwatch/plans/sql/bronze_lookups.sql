SELECT source_url,
       file_name[4:] AS list_name,
       nullif(cells[list_position(header, list_name || '_code')], '') AS code,
       nullif(cells[list_position(header, list_name || if(list_name = 'sector', '_name', '_text'))], '') AS code_text
FROM delimited_lines
WHERE regexp_full_match(file_name, 'pr\.(sector|class|measure|period|footnote|duration|seasonal)')
  AND line_number > 1
