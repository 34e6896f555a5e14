-- uses: clean
SELECT trip_id, dow, day_name, pickup_hour, strftime(pickup_datetime, '%m/%d/%Y') AS date_label,
       duration_min, cost
FROM clean
