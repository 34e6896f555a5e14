-- uses: clean
SELECT window_start, count(*) AS trips, sum(trip_distance) / sum(duration_min / 60) AS mph
FROM (
    SELECT trip_distance, duration_min,
           time_bucket(INTERVAL 15 MINUTE, dropoff_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM clean
    WHERE trip_distance > 0 AND isfinite(trip_distance) AND duration_min > 0 AND duration_min <= 180
)
GROUP BY ALL
