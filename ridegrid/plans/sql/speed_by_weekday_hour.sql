-- uses: clean
SELECT *, max(mph) OVER () / mph AS slowdown
FROM (
    SELECT dow, pickup_hour, count(*) AS trips, sum(trip_distance) / sum(duration_min / 60) AS mph
    FROM clean
    WHERE trip_distance > 0 AND isfinite(trip_distance) AND duration_min > 0 AND duration_min <= 180
    GROUP BY ALL
)
