-- The size of every table and view, given `raw`, `fact`, `quarantine` and `zone_lookup`.
SELECT 'raw_yellow_trips' AS object_name, count() AS row_count, NULL::BIGINT AS trips,
    sum(total_amount) AS total_amount
FROM raw
UNION ALL SELECT 'silver_trips', count(), NULL, sum(total_amount) FROM fact
UNION ALL SELECT 'fact_trip', count(), NULL, sum(total_amount) FROM fact
UNION ALL SELECT 'quarantine_trips', count(), NULL, sum(total_amount) FROM quarantine
UNION ALL SELECT 'dim_zone', count(), NULL, NULL FROM zone_lookup
UNION ALL SELECT 'dim_date', count(), NULL, NULL FROM ${calendar_days}
UNION ALL SELECT 'dim_payment_type', count(), NULL, NULL FROM payment_codes
UNION ALL SELECT 'dim_vendor', count(), NULL, NULL FROM vendor_codes
UNION ALL SELECT 'v_' || report, report_rows, report_trips, NULL FROM ${report_sizes_of_fact}
