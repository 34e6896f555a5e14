-- Trips inside the bounds, with their cells, calendar, duration and cost.
SELECT *,
       round(pickup_longitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pickup_lon,
       round(pickup_latitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pickup_lat,
       round(dropoff_longitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS dropoff_lon,
       round(dropoff_latitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS dropoff_lat,
       pickup_datetime::DATE AS pickup_date,
       isodow(pickup_datetime)::INT AS dow,
       strftime(pickup_datetime, '%a') AS day_name,
       hour(pickup_datetime)::INT AS pickup_hour,
       epoch(date_trunc('second', dropoff_datetime))::BIGINT
           - epoch(date_trunc('second', pickup_datetime))::BIGINT AS duration_s,
       duration_s / 60 AS duration_min,
       total_amount - tip_amount AS cost,
       2 * 6373 * 0.62137 * asin(sqrt(
           pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
           * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)
       )) AS great_circle_miles
FROM trips
WHERE pickup_latitude > 38 AND pickup_latitude < 43
  AND pickup_longitude > -75 AND pickup_longitude < -72
  AND dropoff_latitude > 36 AND dropoff_latitude < 44
  AND dropoff_longitude > -76 AND dropoff_longitude < -71
