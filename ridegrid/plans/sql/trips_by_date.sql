-- uses: clean
SELECT strftime(pickup_date, '%m/%d/%Y') AS date_label, count(*) AS trips FROM clean GROUP BY ALL
