-- uses: clean, cell_places
SELECT p.zip AS pickup_zip, d.zip AS dropoff_zip, count(*) AS trips, avg(cost) AS avg_cost
FROM clean
JOIN cell_places p ON p.cell_lon = pickup_lon AND p.cell_lat = pickup_lat
JOIN cell_places d ON d.cell_lon = dropoff_lon AND d.cell_lat = dropoff_lat
GROUP BY ALL
