WITH coordinates AS (
    SELECT column_name, if(isnan(degrees), NULL, degrees) AS degrees
    FROM (SELECT trips.* FROM (SELECT 1) LEFT JOIN trips ON true)
    UNPIVOT INCLUDE NULLS (degrees FOR column_name IN (
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
    ))
),
sorted AS (
    SELECT column_name, list(degrees ORDER BY degrees NULLS LAST) AS ascending, count(degrees) AS n
    FROM coordinates
    GROUP BY ALL
),
fences AS (
    SELECT column_name,
           ascending[ceil(0.25 * n)::BIGINT] AS q1,
           ascending[ceil(0.5 * n)::BIGINT] AS q2,
           ascending[ceil(0.75 * n)::BIGINT] AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence,
           q3 + 1.5 * (q3 - q1) AS high_fence
    FROM sorted
)
SELECT fences.*,
       count(*) FILTER (degrees < low_fence - 1e-9) AS n_below,
       count(*) FILTER (degrees > high_fence + 1e-9) AS n_above
FROM fences JOIN coordinates USING (column_name)
GROUP BY ALL
