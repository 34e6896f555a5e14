WITH failures AS (
    SELECT CASE WHEN (pickup_latitude > 38 AND pickup_latitude < 43) IS NOT TRUE THEN 1
                WHEN (pickup_longitude > -75 AND pickup_longitude < -72) IS NOT TRUE THEN 2
                WHEN (dropoff_latitude > 36 AND dropoff_latitude < 44) IS NOT TRUE THEN 3
                WHEN (dropoff_longitude > -76 AND dropoff_longitude < -71) IS NOT TRUE THEN 4
                ELSE 5 END AS fails_at
    FROM trips
)
SELECT step_no, step_name,
       (SELECT count(*) FROM failures WHERE fails_at = step_no) AS dropped,
       (SELECT count(*) FROM failures WHERE fails_at > step_no) AS remaining
FROM (
    VALUES (0, 'raw'), (1, 'pickup_latitude'), (2, 'pickup_longitude'),
           (3, 'dropoff_latitude'), (4, 'dropoff_longitude')
) AS steps (step_no, step_name)
