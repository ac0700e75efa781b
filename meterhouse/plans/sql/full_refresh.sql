WITH raw AS ${raw_landing_schema_drift},
fact AS ${facts_across_months},
failure AS (SELECT gate FROM ${gates_of_fact} WHERE stops_run),
objects (object_name, kind, row_count, total_amount) AS (
    SELECT 'raw_yellow_trips', 'table', count(), sum(total_amount) FROM raw
    UNION ALL SELECT 'dim_zone', 'table', count(), NULL FROM zone_lookup
    UNION ALL SELECT 'dim_date', 'table', count(), NULL FROM ${calendar_days}
    UNION ALL SELECT 'dim_payment_type', 'table', count(), NULL FROM payment_codes
    UNION ALL SELECT 'dim_vendor', 'table', count(), NULL FROM vendor_codes
    UNION ALL SELECT 'silver_trips', 'table', count(), sum(total_amount) FROM fact
    UNION ALL SELECT 'fact_trip', 'table', count(), sum(total_amount) FROM fact
    UNION ALL
    SELECT 'quarantine_trips', 'table', count(), sum(total_amount)
    FROM ${judged_rows}
    WHERE NOT resolves
    UNION ALL
    SELECT 'v_' || report, 'view', if(EXISTS (FROM failure), NULL, report_rows), NULL
    FROM ${report_sizes_of_fact}
)
SELECT *, (FROM failure) AS failed_gate
FROM objects
