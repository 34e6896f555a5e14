-- uses: file_lines
SELECT file_name,
       texts[1] AS vendor_id,
       times[2] AS pickup_datetime,
       times[3] AS dropoff_datetime,
       wholes[4] AS passenger_count,
       decimals[5] AS trip_distance,
       decimals[6] AS pickup_longitude,
       decimals[7] AS pickup_latitude,
       texts[8] AS rate_code,
       texts[9] AS store_and_fwd_flag,
       decimals[10] AS dropoff_longitude,
       decimals[11] AS dropoff_latitude,
       texts[12] AS payment_type,
       decimals[13] AS fare_amount,
       decimals[14] AS surcharge,
       decimals[15] AS mta_tax,
       decimals[16] AS tip_amount,
       decimals[17] AS tolls_amount,
       decimals[18] AS total_amount
FROM file_lines
