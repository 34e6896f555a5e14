-- uses: clean
SELECT pickup_hour, avg(duration_min) AS avg_duration_min FROM clean GROUP BY ALL
