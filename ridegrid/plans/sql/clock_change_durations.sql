-- uses: clean
-- A skipped or repeated time takes the offset before the change. That is the previous day's offset
-- wherever it gives the same wall-clock time back.
WITH times AS (
    SELECT DISTINCT unnest([pickup_datetime, dropoff_datetime]) AS local_time FROM clean
),
instants AS (
    SELECT local_time,
           date_trunc('second', local_time) AS cut,
           epoch(timezone('America/New_York', cut - INTERVAL 1 DAY)) + 86400 AS by_old_offset,
           if(timezone('America/New_York', to_timestamp(by_old_offset)) = cut,
              by_old_offset, epoch(timezone('America/New_York', cut))) AS instant
    FROM times
)
SELECT trip_id, duration_min AS wall_min, (d.instant - p.instant) / 60 AS elapsed_min,
       wall_min IS DISTINCT FROM elapsed_min AS differs
FROM clean
LEFT JOIN instants p ON p.local_time = pickup_datetime
LEFT JOIN instants d ON d.local_time = dropoff_datetime
