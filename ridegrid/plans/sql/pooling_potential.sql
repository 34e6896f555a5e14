-- uses: clean, first_copies
WITH parties AS (
    SELECT pickup_hour, count(*) AS n,
           sum(if(passenger_count BETWEEN 1 AND 9, passenger_count, 1)) AS riders
    FROM clean JOIN first_copies USING (trip_id)
    WHERE pickup_datetime IS NOT NULL
    GROUP BY pickup_date, pickup_hour, minute(pickup_datetime) // 10,
             floor(round(pickup_lon * 1000) / 5), floor(round(pickup_lat * 1000) / 5),
             floor(round(dropoff_lon * 1000) / 5), floor(round(dropoff_lat * 1000) / 5)
)
SELECT pickup_hour, sum(n)::BIGINT AS trips, sum(if(n > 1, n, 0))::BIGINT AS in_company,
       sum(n - least(n, ceil(riders / 4)))::BIGINT AS cabs_saved
FROM parties
GROUP BY ALL
