WITH ends AS (
    SELECT trip_id, 'pickup' AS trip_end, pickup_longitude AS lon, pickup_latitude AS lat,
           -75 AS west, -72 AS east, 38 AS south, 43 AS north
    FROM trips
    UNION ALL
    SELECT trip_id, 'dropoff', dropoff_longitude, dropoff_latitude, -76, -71, 36, 44 FROM trips
),
mended AS (
    SELECT trip_id, trip_end, fix, new_lon, new_lat
    FROM ends, LATERAL (
        VALUES ('none', lon, lat), ('swapped', lat, lon), ('unsigned', -lon, lat),
               ('tenfold_latitude', lon, lat / 10), ('tenfold_longitude', lon / 10, lat)
    ) AS fixes (fix, new_lon, new_lat)
    WHERE new_lon > west AND new_lon < east AND new_lat > south AND new_lat < north
)
SELECT trip_id,
       p.new_lon AS pickup_longitude, p.new_lat AS pickup_latitude, p.fix AS pickup_fix,
       d.new_lon AS dropoff_longitude, d.new_lat AS dropoff_latitude, d.fix AS dropoff_fix
FROM mended p JOIN mended d USING (trip_id)
WHERE p.trip_end = 'pickup' AND d.trip_end = 'dropoff' AND (p.fix <> 'none' OR d.fix <> 'none')
