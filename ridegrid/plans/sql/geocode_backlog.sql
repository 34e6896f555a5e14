-- uses: cells, replies
WITH asked AS (
    SELECT round(try_cast(lon::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE AS cell_lon,
           round(try_cast(lat::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE AS cell_lat,
           bool_or(has_address) AS answered, count(*) AS calls
    FROM replies
    GROUP BY ALL
)
SELECT cell_lon, cell_lat, sum(trips)::BIGINT AS trip_ends, coalesce(max(calls), 0) AS failed_calls
FROM cells LEFT JOIN asked USING (cell_lon, cell_lat)
WHERE answered IS NOT TRUE
GROUP BY ALL
