-- uses: replies
SELECT * EXCLUDE (requested_at, lon, lat) FROM replies
