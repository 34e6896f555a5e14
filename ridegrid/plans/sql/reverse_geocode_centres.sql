-- uses: named_places
WITH centres AS (
    SELECT trip_end, zone_id,
           round(lon::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS cell_lon,
           round(lat::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS cell_lat
    FROM zone_map
),
nearest AS (
    SELECT trip_end, zone_id, place_id,
           2 * 6373 * 0.62137 * asin(sqrt(
               pow(sin(radians(lat - cell_lat) / 2), 2)
               + cos(radians(cell_lat)) * cos(radians(lat))
               * pow(sin(radians(lon - cell_lon) / 2), 2)
           )) AS miles,
           area, zip
    FROM centres LEFT JOIN named_places ON true
    QUALIFY row_number() OVER (PARTITION BY trip_end, zone_id ORDER BY miles, place_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY area ORDER BY trip_end DESC, zone_id) = 1 AS first_of_area
FROM nearest
