-- uses: zoned
SELECT trip_id, pickup_zone, pickup_area, pickup_zip, dropoff_zone, dropoff_area, dropoff_zip
FROM zoned
