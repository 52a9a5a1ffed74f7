-- The records in the landed files.
SELECT feed, file_name, landed_at,
       fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4
FROM (
    SELECT *, [CASE WHEN p NOT IN ('NULL', 'null', '') THEN p END FOR p IN parts] AS fields
    FROM known_file_lines
    WHERE line_no > 1 AND len(parts) = 4
)
