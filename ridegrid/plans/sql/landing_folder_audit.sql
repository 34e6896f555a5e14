WITH marked AS (
    SELECT *, trim(regexp_replace(line_text, '\r$', ''), ' ') = '' AS blank,
           line_no - min(if(blank, NULL, line_no)) OVER (PARTITION BY file_name) AS after_header
    FROM trip_file_lines
),
traced AS (
    SELECT *, NOT blank AND after_header > 0 AS is_data,
           min(if(is_data, file_name, NULL)) OVER (PARTITION BY line_text) AS first_file
    FROM marked
),
header AS (
    SELECT string_agg(column_name, ',') AS wanted
    FROM (DESCRIBE SELECT * EXCLUDE (trip_id, file_month) FROM trips)
)
SELECT file_name, file_name GLOB 'tripdata_2014-*.csv' AS selected,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (is_data) AS data_lines,
       bool_and(
           translate(line_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ "', 'abcdefghijklmnopqrstuvwxyz')
           = (SELECT wanted FROM header)
       ) FILTER (after_header = 0) AS header_ok,
       count(*) FILTER (is_data AND first_file < file_name) AS seen_lines,
       min(first_file) FILTER (is_data AND first_file < file_name) AS seen_in
FROM traced
GROUP BY file_name
