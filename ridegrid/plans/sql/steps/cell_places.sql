-- uses: cells, named_places
-- Each cell with its nearest place, found by trying every place.
WITH nearest AS (
    SELECT cell_lon, cell_lat,
           min({
               'miles': 2 * 6373 * 0.62137 * asin(sqrt(
                   pow(sin(radians(lat - cell_lat) / 2), 2)
                   + cos(radians(cell_lat)) * cos(radians(lat))
                   * pow(sin(radians(lon - cell_lon) / 2), 2)
               )),
               'id': place_id
           }) AS best
    FROM (SELECT DISTINCT cell_lon, cell_lat FROM cells) LEFT JOIN named_places ON true
    GROUP BY ALL
)
SELECT cell_lon, cell_lat, place_id, best.miles AS miles, area, zip
FROM nearest LEFT JOIN named_places ON place_id = best.id
