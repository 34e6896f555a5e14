-- uses: file_rides
SELECT *
FROM file_rides
WHERE pickup_latitude > 38 AND pickup_latitude < 43
  AND pickup_longitude > -75 AND pickup_longitude < -72
  AND dropoff_latitude > 36 AND dropoff_latitude < 44
  AND dropoff_longitude > -76 AND dropoff_longitude < -71
