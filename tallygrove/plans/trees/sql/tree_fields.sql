WITH split AS (
    SELECT line_id, file_name, [{strip(piece)} FOR piece IN string_split(line, ';')] AS f
    FROM tree_lines
), numbers AS (
    SELECT *,
           TRY_CAST(regexp_extract(
               f[4], '([0-9]{1,2})[\t-\r\x85\pZ]*[eE]', 1
           ) AS INTEGER) AS ordinal,
           TRY_CAST(regexp_extract(
               f[4], '(?:^|[^\pL\pM\p{Nd}_])([0-9]{1,2})(?:$|[^\pL\pM\p{Nd}_])', 1
           ) AS INTEGER) AS bare
    FROM split
)
SELECT line_id, file_name, f, len(f) AS width, f[1] AS gps, f[4] AS commune, f[7] AS address,
       f[12] AS genus, f[13] AS species,
       {decimal(f[8])} AS circumference,
       {decimal(f[9])} AS height_m,
       CASE WHEN ordinal BETWEEN 1 AND 20 THEN ordinal
            WHEN bare BETWEEN 1 AND 20 THEN bare END AS district,
       CASE WHEN ordinal BETWEEN 1 AND 20 THEN 'ordinal'
            WHEN bare BETWEEN 1 AND 20 THEN 'number' ELSE 'none' END AS found_by
FROM numbers
