-- uses: file_rides
SELECT * FROM file_rides
