-- uses: zoned
WITH timed AS (
    SELECT *, date_trunc('second', pickup_datetime) AS starts,
           date_trunc('second', dropoff_datetime) AS ends
    FROM zoned
    WHERE duration_min > 0 AND duration_min <= 180
),
waits AS (
    SELECT this.dropoff_zone, hour(this.ends)::INT AS dropoff_hour,
           date_diff('second', this.ends, later.starts) / 60 AS wait_min
    FROM timed this
    ASOF LEFT JOIN timed later
        ON later.pickup_lon = this.dropoff_lon AND later.pickup_lat = this.dropoff_lat
       AND this.ends < later.starts
)
SELECT dropoff_zone, dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait_min <= 60) AS followed,
       avg(wait_min) FILTER (wait_min <= 60) AS avg_wait_min
FROM waits
GROUP BY ALL
