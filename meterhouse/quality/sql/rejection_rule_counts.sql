WITH flags AS (
    SELECT
        source_month, vendor_id, COLUMNS('bad_'),
        bad_fare::INT + bad_distance::INT + bad_time_order::INT + bad_duration::INT AS faults
    FROM ${judged_feed}
)
SELECT
    source_month, vendor_id, rule,
    count() AS raw_rows,
    count() FILTER (failed) AS failed_rows,
    count() FILTER (failed AND faults = 1) AS sole_reason_rows,
    100 * failed_rows / raw_rows AS failed_pct
FROM flags UNPIVOT (failed FOR rule IN (bad_fare, bad_distance, bad_time_order, bad_duration))
GROUP BY source_month, vendor_id, rule
