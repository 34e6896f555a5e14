-- uses: cell_places
SELECT *
FROM (SELECT cell_lon, cell_lat FROM cell_places)
LEFT JOIN (SELECT * FROM cell_places WHERE miles <= 1) USING (cell_lon, cell_lat)
