-- uses: clean, first_copies
WITH offers AS (
    SELECT trip_id, cost, blur_level,
           {
               'period_start': date_trunc(period, pickup_datetime)::TIMESTAMP,
               'place': [
                   if(decimals = 2, round(c::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE,
                      round(c::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE)
                   FOR c IN [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude]
               ]
           } AS blurred
    FROM clean JOIN first_copies USING (trip_id),
         (VALUES (1, 2, 'hour'), (2, 2, 'day'), (3, 2, 'month'), (4, 1, 'month'))
             levels(blur_level, decimals, period)
    WHERE pickup_datetime IS NOT NULL
),
up_to_1 AS (
    SELECT * FROM offers WHERE blur_level = 1 QUALIFY count(*) OVER (PARTITION BY blurred) >= 5
),
up_to_2 AS (
    SELECT * FROM up_to_1 UNION ALL
    SELECT * FROM offers ANTI JOIN up_to_1 USING (trip_id)
    WHERE blur_level = 2 QUALIFY count(*) OVER (PARTITION BY blurred) >= 5
),
up_to_3 AS (
    SELECT * FROM up_to_2 UNION ALL
    SELECT * FROM offers ANTI JOIN up_to_2 USING (trip_id)
    WHERE blur_level = 3 QUALIFY count(*) OVER (PARTITION BY blurred) >= 5
),
up_to_4 AS (
    SELECT * FROM up_to_3 UNION ALL
    SELECT * FROM offers ANTI JOIN up_to_3 USING (trip_id)
    WHERE blur_level = 4 QUALIFY count(*) OVER (PARTITION BY blurred) >= 5
)
SELECT blur_level, blurred.period_start,
       blurred.place[1] AS pickup_lon, blurred.place[2] AS pickup_lat,
       blurred.place[3] AS dropoff_lon, blurred.place[4] AS dropoff_lat,
       count(*) AS rides, avg(cost) AS avg_cost
FROM up_to_4
GROUP BY ALL
