-- uses: clean, newest_replies
SELECT response_id IS NOT NULL AS geocoded,
       CASE WHEN zip = '11420' THEN 'JFK Terminal' ELSE area END AS area,
       count(*) AS trips
FROM clean LEFT JOIN newest_replies ON lon = pickup_lon AND lat = pickup_lat
GROUP BY ALL
