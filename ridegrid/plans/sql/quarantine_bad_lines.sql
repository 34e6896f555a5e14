-- uses: file_lines
WITH faults AS (
    SELECT *,
           [
               i FOR i IN [2, 3, 4, 5, 6, 7, 10, 11, 13, 14, 15, 16, 17, 18]
               IF texts[i] IS NOT NULL AND CASE WHEN i < 4 THEN times[i] IS NULL
                                                WHEN i = 4 THEN wholes[i] IS NULL
                                                ELSE decimals[i] IS NULL END
           ][1] AS unreadable_at,
           CASE WHEN (decimals[6] > -75 AND decimals[6] < -72) IS NOT TRUE THEN 6
                WHEN (decimals[7] > 38 AND decimals[7] < 43) IS NOT TRUE THEN 7
                WHEN (decimals[10] > -76 AND decimals[10] < -71) IS NOT TRUE THEN 10
                WHEN (decimals[11] > 36 AND decimals[11] < 44) IS NOT TRUE THEN 11 END AS outside_at
    FROM file_lines
)
SELECT file_name, line_no,
       CASE WHEN len(texts) <> 18 THEN 'field_count'
            WHEN unreadable_at IS NOT NULL THEN 'unreadable'
            WHEN outside_at IS NOT NULL THEN 'out_of_bounds' END AS reason,
       [
           'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance',
           'pickup_longitude', 'pickup_latitude', 'rate_code', 'store_and_fwd_flag',
           'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'surcharge',
           'mta_tax', 'tip_amount', 'tolls_amount', 'total_amount'
       ][if(len(texts) = 18, coalesce(unreadable_at, outside_at), NULL)] AS bad_column,
       line_text
FROM faults
WHERE reason IS NOT NULL
