WITH filed AS (
    SELECT (source_month || '-01')::DATE AS first_day
    FROM ${raw_landing}
    WHERE source_month[6:] BETWEEN '01' AND '12'
),
counts AS (
    SELECT strftime(day, '%Y-%m') AS source_month, count(first_day) AS raw_rows
    FROM (
        SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS day
        FROM filed
    )
    LEFT JOIN filed ON first_day = day
    GROUP BY day
)
SELECT
    *,
    avg(raw_rows) OVER (
        ORDER BY source_month ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW
    ) AS neighbour_rows,
    raw_rows / nullif(neighbour_rows, 0) AS ratio,
    CASE
        WHEN raw_rows = 0 THEN 'missing'
        WHEN ratio < 0.6 THEN 'low'
        WHEN ratio > 1.4 THEN 'high'
        ELSE 'ok'
    END AS status
FROM counts
