SELECT place_id, lon, lat,
       coalesce(commercial, neighbourhood, suburb, road) AS area,
       nullif(regexp_extract(postcode, '^[0-9]{5}'), '') AS zip
FROM places
WHERE isfinite(lon) AND isfinite(lat)
