WITH raw AS ${raw_landing},
first_days AS (
    SELECT DISTINCT source_month, TRY_CAST(source_month || '-01' AS DATE) AS first_day FROM raw
),
days AS (
    SELECT source_month, first_day + unnest(range(day(last_day(first_day))))::INT AS date_key
    FROM first_days
),
counted AS (
    SELECT source_month, pickup_datetime::DATE AS date_key, count() AS found FROM raw GROUP BY ALL
)
SELECT
    source_month,
    date_key,
    ifnull(found, 0) AS raw_rows,
    median(found) OVER (PARTITION BY source_month) AS usual_rows,
    CASE WHEN raw_rows = 0 THEN 'empty' WHEN raw_rows < usual_rows / 4 THEN 'thin' ELSE 'ok' END
        AS status
FROM days
LEFT JOIN counted USING (source_month, date_key)
