-- uses: zoned
SELECT pickup_zone, dropoff_zone, count(*) AS trips,
       sum(trip_distance) AS metered_miles, sum(great_circle_miles) AS direct_miles,
       metered_miles / direct_miles AS detour_ratio,
       count(*) FILTER (trip_distance > 2 * great_circle_miles) AS long_detours
FROM zoned
WHERE trip_distance > 0 AND isfinite(trip_distance)
  AND (pickup_longitude <> dropoff_longitude OR pickup_latitude <> dropoff_latitude)
GROUP BY pickup_zone, dropoff_zone
