-- uses: tree_register_merge
-- Trees within 30 m of each other, by the haversine formula; 0.0003 degrees of latitude are 33 m.
SELECT a.tree_no, a.line_id, a.district, b.line_id AS other_line, b.district AS other_district,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       ))) AS metres
FROM tree_register_merge a
JOIN tree_register_merge b ON b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003
WHERE a.line_id <> b.line_id AND metres <= 30
