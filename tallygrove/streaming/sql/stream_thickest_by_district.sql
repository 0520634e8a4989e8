-- uses: thickest_lines
SELECT district, gps, circumference, count(*) AS n_lines FROM thickest_lines GROUP BY ALL
