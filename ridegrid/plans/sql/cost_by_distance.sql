-- uses: clean
SELECT rate_code, least(floor(trip_distance), 30)::INT AS mile_band, count(*) AS trips,
       avg(cost) AS avg_cost, median(cost) AS median_cost,
       sum(cost) / sum(trip_distance) AS cost_per_mile, avg(tip_amount) AS avg_tip
FROM clean
WHERE trip_distance > 0 AND isfinite(trip_distance) AND cost > 0 AND isfinite(cost)
GROUP BY ALL
