-- uses: routed
SELECT pickup_area, dropoff_area, sum(trips)::BIGINT AS trips,
       first(pickup_hour ORDER BY mean_min, pickup_hour) AS best_hour, min(mean_min) AS best_min,
       first(pickup_hour ORDER BY mean_min DESC, pickup_hour) AS worst_hour,
       max(mean_min) AS worst_min
FROM (
    SELECT pickup_area, dropoff_area, pickup_hour, count(*) AS trips,
           sum(duration_s) / (count(*) * 60) AS mean_min
    FROM routed
    WHERE duration_s > 0
    GROUP BY ALL
)
GROUP BY pickup_area, dropoff_area
