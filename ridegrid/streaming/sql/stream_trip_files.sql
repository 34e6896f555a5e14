-- uses: clean_file_rides
SELECT file_name, pickup_datetime, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       round(pickup_longitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pickup_lon_grid,
       round(pickup_latitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pickup_lat_grid,
       round(dropoff_longitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS dropoff_lon_grid,
       round(dropoff_latitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS dropoff_lat_grid,
       date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS duration_min,
       total_amount - tip_amount AS cost
FROM clean_file_rides
