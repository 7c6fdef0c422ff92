-- length in UTF-16 code units: code points plus one per supplementary character
SELECT line_id,
       (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INT AS length
FROM sensor_lines
