SELECT DISTINCT * EXCLUDE (trip_id, file_month) FROM trips
