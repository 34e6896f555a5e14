-- uses: clean, year_dates
WITH hours AS (
    SELECT pickup_date, unnest(range(24))::INT AS pickup_hour FROM year_dates
),
counted AS (
    SELECT pickup_date, pickup_hour, count(trip_id) AS n
    FROM hours LEFT JOIN clean USING (pickup_date, pickup_hour)
    GROUP BY ALL
)
SELECT isodow(pickup_date)::INT AS dow, pickup_hour,
       sum(n)::BIGINT AS trips, avg(n) AS avg_trips, max(n) AS peak_trips
FROM counted
GROUP BY ALL
