WITH days AS (
    SELECT 'before' AS phase, * FROM ${daily_metrics}
    UNION ALL BY NAME
    SELECT 'after' AS phase, * FROM ${daily_metrics_incremental}
)
SELECT
    phase, strftime(date_key, '%Y-%m') AS pickup_month, is_weekend, count() AS days,
    sum(trips)::BIGINT AS trips, sum(revenue) AS revenue,
    first(date_key ORDER BY trips DESC, date_key) AS busiest_date
FROM days
GROUP BY ALL
