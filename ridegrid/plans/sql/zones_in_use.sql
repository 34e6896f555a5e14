-- uses: cell_zones
SELECT trip_end, zone_id, sum(trips)::BIGINT AS trips, count(*) AS cells,
       sum(miles * trips) / sum(trips) AS avg_miles, max(miles) AS max_miles
FROM (
    SELECT *,
           2 * 6373 * 0.62137 * asin(sqrt(
               pow(sin(radians(lat - cell_lat) / 2), 2)
               + cos(radians(cell_lat)) * cos(radians(lat))
               * pow(sin(radians(lon - cell_lon) / 2), 2)
           )) AS miles
    FROM cell_zones
    WHERE zone_id IS NOT NULL
)
GROUP BY trip_end, zone_id
