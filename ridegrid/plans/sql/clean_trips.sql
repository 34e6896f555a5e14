-- uses: clean
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       fare_amount, tip_amount, total_amount
FROM clean
