WITH delivery AS (FROM ${redelivered_rows} WHERE source_month = '2024-04'),
fact AS ${fact_after_reload},
touched AS (
    SELECT pickup_date_key
    FROM (FROM fact UNION ALL FROM ${fact_trip})
    SEMI JOIN delivery USING (source_month)
)
SELECT *, date_key IN (FROM touched) AS refreshed
FROM ${daily_report_of_fact}
