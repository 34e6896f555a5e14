-- uses: clean
-- The profile of each ride field at the stages 'raw' and 'clean'.
WITH staged AS (
    SELECT 'raw' AS stage, * FROM trips
    UNION ALL BY NAME
    SELECT 'clean' AS stage, * REPLACE (coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag)
    FROM clean
    UNION ALL BY NAME
    SELECT unnest(['raw', 'clean']) AS stage
),
fields AS (
    SELECT stage, column_name, number::DOUBLE AS number, NULL AS text
    FROM staged UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        passenger_count, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude,
        dropoff_latitude, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
    ))
    UNION ALL
    SELECT stage, column_name, NULL, text
    FROM staged UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (vendor_id, rate_code, store_and_fwd_flag, payment_type)
    )
),
valued AS (
    SELECT *, if(text SIMILAR TO '[0-9eE+. -]+', try_cast(text AS DOUBLE), number) AS amount
    FROM fields
)
SELECT stage, column_name,
       count(number) + count(text) AS non_null,
       avg(amount) AS mean,
       CASE WHEN count(amount) > 1 AND NOT bool_and(isfinite(amount)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(amount) FILTER (isfinite(amount)) END AS stddev,
       min(number) AS min_num, max(number) AS max_num,
       min(text) AS min_text, max(text) AS max_text
FROM valued
GROUP BY stage, column_name
