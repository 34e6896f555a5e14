-- uses: clean
SELECT dow, count(*) AS trips FROM clean GROUP BY ALL
