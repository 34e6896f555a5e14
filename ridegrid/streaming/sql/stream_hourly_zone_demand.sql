-- uses: zoned
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_zone, count(*) AS trips,
       sum(coalesce(passenger_count, 0))::BIGINT AS passengers
FROM zoned
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
