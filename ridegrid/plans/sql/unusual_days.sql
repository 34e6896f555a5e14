-- uses: clean, year_dates
SELECT pickup_date, trips,
       median(trips) OVER (PARTITION BY isodow(pickup_date))::DOUBLE AS usual_trips,
       CASE WHEN trips < 0.75 * usual_trips THEN 'low'
            WHEN trips > 1.25 * usual_trips THEN 'high'
            ELSE 'usual' END AS verdict
FROM (
    SELECT pickup_date, count(trip_id) AS trips
    FROM year_dates LEFT JOIN clean USING (pickup_date)
    GROUP BY ALL
)
