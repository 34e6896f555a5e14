-- uses: clean
SELECT pickup_hour, count(*) AS trips FROM clean GROUP BY ALL
