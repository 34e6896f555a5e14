-- uses: clean
WITH counts AS (
    SELECT file_month, measure,
           CASE WHEN amount > 0 AND isfinite(amount)
                THEN least(greatest(round(16 * log2(amount)), -64), 160) ELSE -65 END AS band,
           count(*) AS n
    FROM clean UNPIVOT INCLUDE NULLS (amount FOR measure IN (duration_min, trip_distance, cost))
    GROUP BY ALL
),
compared AS (
    SELECT this.file_month, this.measure, edge,
           sum(n) FILTER (other.file_month = this.file_month) AS trips,
           sum(n) FILTER (other.file_month < this.file_month) AS earlier,
           sum(if(band <= edge, n, 0)) FILTER (other.file_month = this.file_month) AS below,
           sum(if(band <= edge, n, 0)) FILTER (other.file_month < this.file_month) AS earlier_below
    FROM (SELECT DISTINCT file_month, measure, unnest(range(-65, 161)) AS edge FROM counts) this
    JOIN counts other USING (measure)
    GROUP BY ALL
)
SELECT *, coalesce(drift > greatest(noise, 0.03), false) AS changed
FROM (
    SELECT file_month, measure, trips::BIGINT AS trips,
           max(abs(below / trips - earlier_below / earlier)) AS drift,
           max(sqrt(ln(2 / 0.001) / 2 * (1 / trips + 1 / earlier))) AS noise
    FROM compared
    GROUP BY ALL
)
