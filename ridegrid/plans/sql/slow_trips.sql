-- uses: zoned
SELECT trip_id, pickup_zone, dropoff_zone, pickup_hour, duration_min, usual_s / 60 AS usual_min
FROM (
    SELECT *,
           quantile_disc(duration_s, 0.5) OVER (PARTITION BY pickup_zone, dropoff_zone, pickup_hour)
               AS usual_s
    FROM zoned
    WHERE duration_s > 0
)
WHERE duration_s > 2 * usual_s
