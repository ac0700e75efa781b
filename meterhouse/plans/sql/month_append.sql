WITH delivery AS (FROM ${redelivered_rows} WHERE source_month = '2024-07')
FROM ${fact_after_reload}
