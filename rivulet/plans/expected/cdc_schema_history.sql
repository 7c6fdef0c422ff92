-- latest definition per table id by (file, pos, line_no); dropped tables absent
WITH r AS (
  SELECT line_no, json_extract_string(record, '$.position.file') AS f,
         TRY_CAST(json_extract_string(record, '$.position.pos') AS BIGINT) AS p,
         unnest(json_extract(record, '$.tableChanges[*]')) AS tc
  FROM schema_history
), l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(tc, '$.id') ORDER BY f DESC, p DESC, line_no DESC) AS rn
    FROM r)
  WHERE rn = 1 AND upper(json_extract_string(tc, '$.type')) <> 'DROP'
), c AS (
  SELECT replace(json_extract_string(tc, '$.id'), '"', '') AS table_id,
         json_extract_string(tc, '$.table.primaryKeyColumnNames[*]') AS pk,
         unnest(json_extract(tc, '$.table.columns[*]')) AS col
  FROM l
)
SELECT table_id, json_extract_string(col, '$.name') AS column_name,
       TRY_CAST(json_extract_string(col, '$.position') AS INT) AS position,
       json_extract_string(col, '$.typeName') AS type_name,
       TRY_CAST(json_extract_string(col, '$.optional') AS BOOLEAN) AS optional,
       coalesce(list_contains(pk, json_extract_string(col, '$.name')), false) AS is_key
FROM c
