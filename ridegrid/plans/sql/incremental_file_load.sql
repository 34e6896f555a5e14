-- uses: clean_file_rides
SELECT file_name, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM clean_file_rides
GROUP BY ALL
