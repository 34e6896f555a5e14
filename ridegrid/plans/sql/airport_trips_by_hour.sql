-- uses: zoned
SELECT CASE WHEN pickup_zip = dropoff_zip THEN 'within'
            WHEN pickup_zip = '11420' THEN 'from'
            ELSE 'to' END AS direction,
       pickup_hour, count(*) AS trips, avg(duration_min) AS avg_duration_min, avg(cost) AS avg_cost
FROM zoned
WHERE '11420' IN (pickup_zip, dropoff_zip)
GROUP BY ALL
