-- uses: zoned
SELECT area, hour_of_day, count(*) FILTER (NOT arrives) AS departures,
       count(*) FILTER (arrives) AS arrivals, arrivals - departures AS net_flow
FROM (
    SELECT pickup_area AS area, pickup_hour AS hour_of_day, false AS arrives FROM zoned
    UNION ALL
    SELECT dropoff_area, hour(dropoff_datetime)::INT, true FROM zoned
)
WHERE hour_of_day IS NOT NULL
GROUP BY area, hour_of_day
