-- uses: clean
SELECT dow, day_name, avg(duration_min) AS avg_duration_min FROM clean GROUP BY ALL
