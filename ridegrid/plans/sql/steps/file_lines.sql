-- The data lines of the year's files, each split into fields and read in every type.
WITH data_lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS body
    FROM trip_file_lines
    WHERE file_name GLOB 'tripdata_2014-*.csv' AND trim(body, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
SELECT *,
       [
           nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
           FOR f IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS texts,
       [
           if(f SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d',
              try_strptime(f, '%Y-%m-%d %H:%M:%S'), NULL)
           FOR f IN texts
       ] AS times,
       [if(f SIMILAR TO '[+-]?\d+', try_cast(f AS INT), NULL) FOR f IN texts] AS wholes,
       [
           if(f SIMILAR TO '[0-9eE+. -]+' AND isfinite(try_cast(f AS DOUBLE)),
              try_cast(f AS DOUBLE), NULL)
           FOR f IN texts
       ] AS decimals
FROM data_lines
