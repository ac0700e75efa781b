-- Per month of `raw`, the rows of each trip table and the revenue in `fact`.
SELECT
    source_month, raw_rows, ifnull(facts, 0) AS silver_rows, ifnull(facts, 0) AS fact_rows,
    quarantine_rows, revenue
FROM (
    SELECT source_month, count() AS raw_rows, count() FILTER (NOT resolves) AS quarantine_rows
    FROM ${judged_rows}
    GROUP BY ALL
)
LEFT JOIN (SELECT source_month, count() AS facts, sum(total_amount) AS revenue FROM fact GROUP BY ALL)
    USING (source_month)
