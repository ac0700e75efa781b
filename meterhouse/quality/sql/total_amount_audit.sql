WITH gaps AS (
    SELECT
        regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS source_month,
        vendorid AS vendor_id,
        total_amount - fare_amount - ifnull(surcharge_amount, 0) - ifnull(tip_amount, 0)
            - ifnull(tolls_amount, 0) AS gap
    FROM trip_feed
)
SELECT
    source_month, vendor_id,
    count() AS row_count,
    count() - count(gap) AS unverifiable_rows,
    count() FILTER (gap BETWEEN -0.005 AND 0.005) AS balanced_rows,
    count() FILTER (gap > 0.005) AS over_rows,
    count() FILTER (gap < -0.005) AS under_rows,
    sum(if(abs(gap) > 0.005, abs(gap), 0)) AS gap_amount
FROM gaps
GROUP BY ALL
