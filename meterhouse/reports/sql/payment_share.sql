WITH fact AS ${fact_trip},
listed AS (
    SELECT *, count() OVER (PARTITION BY source_month) AS whole
    FROM ${named_facts}
    WHERE payment_type_name IS NOT NULL
)
SELECT
    source_month, payment_type_name, count() AS trips,
    ((20000 * trips + whole) // (2 * whole)) / 100 AS share_pct
FROM listed
GROUP BY source_month, payment_type_name, whole
