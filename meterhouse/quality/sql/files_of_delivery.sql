-- The manifest of the files in `delivered`.
WITH named AS (
    SELECT
        source_file,
        tpep_pickup_datetime AS pickup,
        delivered AS whole_row,
        regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS source_month,
        source_month[6:] BETWEEN '01' AND '12' AS name_ok
    FROM delivered
)
SELECT
    source_file, source_month, name_ok,
    count() AS row_count,
    count(DISTINCT whole_row) AS distinct_rows,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup,
    count() FILTER (strftime(pickup, '%Y-%m') = source_month) AS in_month_rows
FROM named
GROUP BY ALL
