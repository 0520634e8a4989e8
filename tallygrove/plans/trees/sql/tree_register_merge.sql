-- uses: tree_inventory_load
SELECT tree_no, line_id, district, lat, lon, address, circumference, height_m, genus, species,
       surveyed_on
FROM tree_inventory_load
WHERE tree_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tree_no ORDER BY surveyed_on DESC NULLS LAST, line_id DESC
) = 1
