-- uses: zoned
SELECT pickup_date, pickup_zone, dropoff_zone, count(*) AS trips,
       avg(duration_min) AS avg_duration_min, avg(fare_amount) AS avg_fare,
       max(file_month) AS last_file_month
FROM zoned
WHERE pickup_date IS NOT NULL
GROUP BY ALL
