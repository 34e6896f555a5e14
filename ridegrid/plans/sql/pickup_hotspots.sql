-- uses: clean
SELECT weekend, pickup_hour,
       row_number() OVER (slot ORDER BY trips DESC, cell_lon, cell_lat)::INT AS cell_rank,
       cell_lon, cell_lat, trips, trips / sum(trips) OVER slot AS trip_share
FROM (
    SELECT dow >= 6 AS weekend, pickup_hour, pickup_lon AS cell_lon, pickup_lat AS cell_lat,
           count(*) AS trips
    FROM clean
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
WINDOW slot AS (PARTITION BY weekend, pickup_hour)
QUALIFY cell_rank <= 10
