WITH raw AS ${raw_landing},
delivered_months AS (
    SELECT
        source_month,
        count() AS raw_rows,
        count() FILTER (
            coalesce(pickup_issue, dropoff_issue) IS NOT NULL
            OR (pickup_date BETWEEN '2023-12-01' AND '2025-12-31') IS NOT TRUE
        ) AS quarantine_rows
    FROM ${judged_rows}
    GROUP BY ALL
),
kept_months AS (
    SELECT source_month, count() AS trips, sum(total_amount) AS revenue
    FROM ${numbered_copies}
    WHERE copy_no = 1
        AND coalesce(pickup_issue, dropoff_issue) IS NULL
        AND pickup_date BETWEEN '2023-12-01' AND '2025-12-31'
    GROUP BY ALL
)
SELECT
    source_month, raw_rows, ifnull(trips, 0) AS silver_rows, silver_rows AS fact_rows,
    quarantine_rows, revenue
FROM delivered_months
LEFT JOIN kept_months USING (source_month)
