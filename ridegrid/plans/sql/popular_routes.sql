-- uses: routed
SELECT pickup_area, dropoff_area, count(*) AS trips FROM routed GROUP BY ALL
