-- uses: routed
SELECT pickup_area,
       row_number() OVER (
           PARTITION BY pickup_area ORDER BY trips DESC, dropoff_area NULLS LAST
       )::INT AS route_rank,
       dropoff_area, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_area) AS trip_share
FROM (SELECT pickup_area, dropoff_area, count(*) AS trips FROM routed GROUP BY ALL)
QUALIFY route_rank <= 3
