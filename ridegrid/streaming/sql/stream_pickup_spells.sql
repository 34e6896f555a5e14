-- uses: clean
WITH pickups AS (
    SELECT pickup_lon AS cell_lon, pickup_lat AS cell_lat, pickup_datetime,
           pickup_datetime > INTERVAL 10 MINUTE + lag(pickup_datetime) OVER (
               PARTITION BY pickup_lon, pickup_lat ORDER BY pickup_datetime
           ) AS after_gap
    FROM clean
    WHERE pickup_datetime IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_gap)
               OVER (PARTITION BY cell_lon, cell_lat ORDER BY pickup_datetime) AS spell
    FROM pickups
)
SELECT cell_lon, cell_lat,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS trips
FROM numbered
GROUP BY cell_lon, cell_lat, spell
HAVING count(*) >= 2
