-- uses: routed
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY trips DESC)::INT AS route_rank
    FROM (
        SELECT date_trunc('month', pickup_date) AS month_start, pickup_area, dropoff_area,
               count(*) AS trips
        FROM routed
        WHERE pickup_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT strftime(this.month_start, '%Y-%m') AS pickup_month, this.pickup_area, this.dropoff_area,
       this.trips, this.route_rank, earlier.route_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
       ON earlier.month_start = this.month_start - INTERVAL 1 MONTH
      AND earlier.pickup_area IS NOT DISTINCT FROM this.pickup_area
      AND earlier.dropoff_area IS NOT DISTINCT FROM this.dropoff_area
