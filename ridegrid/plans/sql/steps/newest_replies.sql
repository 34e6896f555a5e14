-- uses: replies
SELECT lon, lat, response_id, requested_at, area, zip
FROM replies
WHERE has_address AND lon IS NOT NULL AND lat IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lon, lat ORDER BY requested_at DESC NULLS LAST, response_id DESC
) = 1
