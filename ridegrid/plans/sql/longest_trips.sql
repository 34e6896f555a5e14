-- uses: clean
SELECT row_number() OVER (ORDER BY duration_s DESC, trip_id)::INT AS trip_rank,
       trip_id, pickup_datetime, duration_min, trip_distance, total_amount
FROM clean
WHERE duration_s IS NOT NULL
QUALIFY trip_rank <= 20
