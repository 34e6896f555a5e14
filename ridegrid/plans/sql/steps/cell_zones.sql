-- uses: cells
-- Each cell with the nearest zone of its trip end.
SELECT cells.*, zone_id, lon, lat, zip,
       CASE WHEN zip = '11420' THEN 'JFK Terminal' ELSE area END AS area
FROM cells LEFT JOIN zone_map USING (trip_end)
QUALIFY row_number() OVER (
    PARTITION BY trip_end, cell_lon, cell_lat
    ORDER BY pow(cell_lon - lon, 2) + pow(cell_lat - lat, 2), zone_id
) = 1
