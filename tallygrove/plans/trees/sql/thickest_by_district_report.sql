-- uses: thickest_lines
SELECT district, (row_number() OVER (ORDER BY district))::INTEGER AS line_no, gps_list,
       'Arrondissement ' || district || ': ' || array_to_string(gps_list, ', ') AS report_line
FROM (SELECT district, list(DISTINCT gps ORDER BY gps) AS gps_list FROM thickest_lines GROUP BY ALL)
