-- uses: csv_records
WITH cells AS (
    SELECT feed, file_name, is_header, len(f) AS width,
           generate_subscripts(f, 1)::INTEGER AS col_no, unnest(f) AS cell
    FROM csv_records
), body AS (
    SELECT feed, file_name, width, col_no, trim(cell, ' ') AS v
    FROM cells
    WHERE NOT is_header AND v <> ''
)
SELECT feed, file_name, col_no, cell AS col_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(TRY_CAST({integer(v)} AS INTEGER)) = count(v) THEN 'int'
            WHEN count({integer(v)}) = count(v) THEN 'bigint'
            WHEN count({decimal(v)}) = count(v) THEN 'double'
            ELSE 'string' END AS col_type,
       count(v) AS n_values
FROM cells LEFT JOIN body USING (feed, file_name, width, col_no)
WHERE is_header
GROUP BY feed, file_name, col_no, cell
