-- The lowest trip_id of each distinct ride.
SELECT trip_id
FROM (SELECT * EXCLUDE (trip_id, file_month), min(trip_id) AS trip_id FROM trips GROUP BY ALL)
