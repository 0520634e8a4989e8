-- uses: tree_inventory_load
WITH daily AS (
    SELECT tree_no, surveyed_on, struct_pack(district, genus, species, circumference, height_m) AS s
    FROM tree_inventory_load
    WHERE tree_no IS NOT NULL AND surveyed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tree_no, surveyed_on ORDER BY line_id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY tree_no ORDER BY surveyed_on)
              - row_number() OVER (PARTITION BY tree_no, s ORDER BY surveyed_on) AS run
    FROM daily
), versions AS (
    SELECT tree_no, min(surveyed_on) AS valid_from, s, count(*) AS n_surveys
    FROM runs
    GROUP BY tree_no, s, run
)
SELECT tree_no, valid_from,
       lead(valid_from) OVER (PARTITION BY tree_no ORDER BY valid_from) AS valid_to,
       s.district, s.genus, s.species, s.circumference, s.height_m, n_surveys
FROM versions
