-- uses: clean
SELECT file_month, vendor_id,
       count(*) AS records,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM clean)) AS clean,
       count(*) FILTER ((
           pickup_longitude <> 0 AND pickup_latitude <> 0
           AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
       ) IS NOT TRUE) AS no_position,
       count(*) FILTER (store_and_fwd_flag IS NULL) AS no_flag,
       count(*) FILTER (strftime(pickup_datetime, '%Y-%m') < file_month) AS late,
       count(*) FILTER (strftime(pickup_datetime, '%Y-%m') > file_month) AS early,
       count(*) FILTER (pickup_datetime IS NULL) AS undated
FROM trips
GROUP BY file_month, vendor_id
