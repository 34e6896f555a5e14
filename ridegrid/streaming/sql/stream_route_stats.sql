-- uses: routed
SELECT pickup_area, dropoff_area, count(*) AS trips, avg(cost) AS avg_cost,
       max(pickup_datetime) AS last_pickup
FROM routed
GROUP BY ALL
