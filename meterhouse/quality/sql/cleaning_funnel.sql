WITH raw AS ${raw_landing},
fates AS (
    SELECT source_month, resolves, NULL AS copy_no FROM ${judged_rows} WHERE NOT clean
    UNION ALL
    SELECT source_month, resolves, copy_no FROM ${numbered_copies}
)
SELECT
    source_month,
    count() AS raw_rows,
    count() FILTER (copy_no IS NULL) AS rejected_rows,
    count() FILTER (copy_no > 1) AS duplicate_rows,
    count() FILTER (copy_no = 1 AND NOT resolves) AS orphan_rows,
    count() FILTER (copy_no = 1 AND resolves) AS silver_rows,
    count() FILTER (NOT resolves) AS quarantine_rows
FROM fates
GROUP BY source_month
