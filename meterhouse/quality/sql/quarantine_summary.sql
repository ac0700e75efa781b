WITH causes AS (
    SELECT
        source_month, clean, month_rows,
        unnest([pickup_issue, dropoff_issue, date_issue]) AS issue,
        unnest([pickup_location_id, dropoff_location_id, year(pickup_datetime)]) AS bad_value
    FROM (SELECT *, count() OVER (PARTITION BY source_month) AS month_rows FROM ${judged_feed})
)
SELECT
    source_month, issue, bad_value, count() AS row_count, count() FILTER (clean) AS clean_rows,
    100 * row_count / month_rows AS share_pct
FROM causes
WHERE issue IS NOT NULL
GROUP BY source_month, issue, bad_value, month_rows
