-- uses: routed
SELECT pickup_area, dropoff_area, pickup_hour,
       avg(duration_min) AS avg_duration_min, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, avg(cost) AS avg_cost
FROM routed
GROUP BY ALL
