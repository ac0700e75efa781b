WITH cells AS (
    SELECT
        source_month, strftime(pickup_date_key, '%Y-%m') AS pickup_month,
        count() AS trips, sum(total_amount) AS revenue
    FROM ${fact_trip}
    GROUP BY ALL
)
SELECT
    source_month, pickup_month,
    datediff('month', (pickup_month || '-01')::DATE, TRY_CAST(source_month || '-01' AS DATE))::INTEGER
        AS months_late,
    trips, revenue,
    100 * trips / sum(trips) OVER (PARTITION BY pickup_month) AS share_pct
FROM cells
