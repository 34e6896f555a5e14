-- uses: clean, cell_zones
SELECT clean.*,
       p.zone_id AS pickup_zone, p.area AS pickup_area, p.zip AS pickup_zip,
       d.zone_id AS dropoff_zone, d.area AS dropoff_area, d.zip AS dropoff_zip
FROM clean
JOIN cell_zones p
  ON p.trip_end = 'pickup' AND p.cell_lon = pickup_lon AND p.cell_lat = pickup_lat
JOIN cell_zones d
  ON d.trip_end = 'dropoff' AND d.cell_lon = dropoff_lon AND d.cell_lat = dropoff_lat
