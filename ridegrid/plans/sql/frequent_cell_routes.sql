-- uses: clean
SELECT *
FROM (
    SELECT pickup_lon AS pickup_cell_lon, pickup_lat AS pickup_cell_lat,
           dropoff_lon AS dropoff_cell_lon, dropoff_lat AS dropoff_cell_lat, count(*) AS trips
    FROM clean
    WHERE pickup_lon <> dropoff_lon OR pickup_lat <> dropoff_lat
    GROUP BY ALL
)
QUALIFY trips * 2000 >= sum(trips) OVER ()
