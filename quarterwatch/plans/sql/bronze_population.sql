SELECT response_id,
       json_extract_string(record, '$."Nation ID"') AS nation_id,
       json_extract_string(record, '$.Nation') AS nation,
       json_extract_string(record, '$.Year') AS year,
       CASE WHEN json_type(record, '$.Population') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(record, '$.Population') AS DOUBLE) END AS population
FROM (SELECT response_id, unnest(records) AS record FROM population_documents WHERE http_status BETWEEN 200 AND 299)
