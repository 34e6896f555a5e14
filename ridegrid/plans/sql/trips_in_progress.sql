-- uses: clean
SELECT at_time, count(*) AS trips, sum(coalesce(passenger_count, 0))::BIGINT AS passengers
FROM (
    SELECT pickup_datetime, passenger_count,
           unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 15 MINUTE))
               AS at_time
    FROM clean
)
WHERE pickup_datetime <= at_time
GROUP BY ALL
