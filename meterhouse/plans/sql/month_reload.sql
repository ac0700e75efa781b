WITH delivery AS (FROM ${redelivered_rows} WHERE source_month = '2024-04')
FROM ${totals_after_reload}
