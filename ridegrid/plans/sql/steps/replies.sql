WITH checked AS (
    SELECT DISTINCT response_id, requested_at, lon, lat,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM geocode_responses
)
SELECT response_id, requested_at, lon, lat,
       coalesce(json_type(document, '$.address') = 'OBJECT', false) AS has_address,
       document ->> '$.address.commercial' AS commercial,
       document ->> '$.address.neighbourhood' AS neighbourhood,
       document ->> '$.address.suburb' AS suburb,
       document ->> '$.address.road' AS road,
       document ->> '$.address.postcode' AS postcode,
       coalesce(commercial, neighbourhood, suburb, road) AS area,
       nullif(regexp_extract(postcode, '^[0-9]{5}'), '') AS zip
FROM checked
