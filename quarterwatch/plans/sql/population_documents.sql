-- Each response with its body as a JSON object, or null if the body is not one, and its records.
SELECT *,
       CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS document,
       CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') END AS records
FROM population_responses
