-- uses: tree_fields
SELECT field_no::INTEGER AS field_no, count(*) AS n_present,
       count(*) FILTER (field_no = width - 1) AS n_last,
       count(*) FILTER (cell = '') AS n_blank,
       count({decimal(cell)}) AS n_numeric,
       count(DISTINCT nullif(cell, '')) AS n_distinct,
       max(length(cell))::INTEGER AS max_length
FROM (SELECT width, unnest(range(width)) AS field_no, unnest(f) AS cell FROM tree_fields)
GROUP BY ALL
