-- uses: zoned, year_dates
WITH days AS (
    SELECT zone_id AS pickup_zone, pickup_date FROM zone_map, year_dates WHERE trip_end = 'pickup'
),
counted AS (
    SELECT pickup_zone, pickup_date, count(trip_id) AS trips
    FROM days LEFT JOIN zoned USING (pickup_zone, pickup_date)
    GROUP BY ALL
)
SELECT *,
       avg(trips) OVER (series ROWS 6 PRECEDING) AS avg_7d,
       trips - lag(trips, 7) OVER series AS week_change
FROM counted
WINDOW series AS (PARTITION BY pickup_zone ORDER BY pickup_date)
