-- uses: clean
SELECT trip_id, trip_distance, great_circle_miles FROM clean
