-- uses: zoned, first_copies
WITH good AS (
    SELECT trip_id, pickup_zone, dropoff_zone, measure,
           if(amount > 0 AND isfinite(amount) AND (measure <> 'duration_min' OR amount <= 180),
              amount, NULL) AS own
    FROM (SELECT * FROM zoned JOIN first_copies USING (trip_id))
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (duration_min, trip_distance, fare_amount))
),
mended AS (
    SELECT *,
           quantile_disc(own, 0.5) OVER (PARTITION BY measure, pickup_zone, dropoff_zone) AS route,
           quantile_disc(own, 0.5) OVER (PARTITION BY measure) AS overall,
           coalesce(own, route, overall) AS amount,
           CASE WHEN own IS NOT NULL THEN 'own' WHEN route IS NOT NULL THEN 'route'
                WHEN overall IS NOT NULL THEN 'all' ELSE 'none' END AS source
    FROM good
)
SELECT trip_id, pickup_zone, dropoff_zone,
       max(amount) FILTER (measure = 'duration_min') AS duration_min,
       max(amount) FILTER (measure = 'trip_distance') AS trip_distance,
       max(amount) FILTER (measure = 'fare_amount') AS fare_amount,
       max(source) FILTER (measure = 'duration_min') AS duration_source,
       max(source) FILTER (measure = 'trip_distance') AS distance_source,
       max(source) FILTER (measure = 'fare_amount') AS fare_source
FROM mended
GROUP BY ALL
