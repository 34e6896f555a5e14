-- uses: clean
SELECT trip_id,
       coalesce(duration_min <= 0 OR duration_min > 180, true) AS bad_duration,
       coalesce(isnan(trip_distance) OR trip_distance <= 0, true) AS bad_distance,
       coalesce(isnan(fare_amount) OR fare_amount <= 0, true) AS bad_fare,
       coalesce(isnan(gap) OR abs(gap) > 0.005, true) AS bad_total
FROM (
    SELECT *, total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount) AS gap
    FROM clean
)
WHERE bad_duration OR bad_distance OR bad_fare OR bad_total
