-- uses: zoned
SELECT * FROM zoned WHERE (pickup_area = dropoff_area) IS NOT TRUE
