SELECT first_trip_id, last_trip_id, copies, deliveries
FROM (
    SELECT * EXCLUDE (trip_id, file_month),
           min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id,
           count(*) AS copies, count(DISTINCT file_month) AS deliveries
    FROM trips
    GROUP BY ALL
)
WHERE copies > 1
