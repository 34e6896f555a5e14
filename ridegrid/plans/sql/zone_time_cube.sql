-- uses: zoned
SELECT grouping(pickup_zone, dow, pickup_hour)::INT AS rolled_up, pickup_zone, dow, pickup_hour,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers, sum(total_amount) AS takings
FROM zoned
GROUP BY CUBE (pickup_zone, dow, pickup_hour)
HAVING count(*) > 0
