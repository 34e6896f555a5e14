-- uses: cell_zones
-- By the definition: every cell is compared with every other.
WITH gaps AS (
    SELECT a.trip_end, a.zone_id, a.cell_lon, a.cell_lat, a.trips, b.zone_id AS other_zone,
           sum(b.trips) AS other_trips,
           sum(b.trips * (pow(a.cell_lon - b.cell_lon, 2) + pow(a.cell_lat - b.cell_lat, 2))) AS gap
    FROM cell_zones a JOIN cell_zones b USING (trip_end)
    WHERE a.zone_id IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT trip_end, zone_id, cell_lon, cell_lat, trips,
           min(gap / nullif(other_trips - 1, 0)) FILTER (other_zone = zone_id) AS inside,
           min(gap / other_trips) FILTER (other_zone <> zone_id) AS outside
    FROM gaps
    GROUP BY ALL
)
SELECT trip_end, zone_id, sum(trips)::BIGINT AS trips,
       sum(trips * coalesce((outside - inside) / greatest(inside, outside), 0)) / sum(trips)
           AS silhouette
FROM sides
GROUP BY trip_end, zone_id
