-- uses: clean
SELECT 'pickup' AS trip_end, pickup_lon AS cell_lon, pickup_lat AS cell_lat, count(*) AS trips
FROM clean GROUP BY ALL
UNION ALL
SELECT 'dropoff', dropoff_lon, dropoff_lat, count(*)
FROM clean GROUP BY ALL
