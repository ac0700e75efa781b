-- A build breaks no rule. Merging new zones then leaves the rows that waited for them to a replay.
WITH known AS (SELECT locationid FROM zone_lookup UNION SELECT locationid FROM zone_lookup_next),
kept (table_name, rules) AS (
    VALUES
        ('dim_zone', ['location_id is unique', 'location_id is not null', 'borough is not null']),
        ('dim_date', ['date_key is unique', 'date_key is not null']),
        ('dim_payment_type', [
            'payment_type_key is unique', 'payment_type_key is not null',
            'payment_type_name is not null', 'is_metered is not null', 'records_tip is not null'
        ]),
        ('dim_vendor', [
            'vendor_key is unique', 'vendor_key is not null', 'vendor_name is not null'
        ]),
        ('fact_trip', ['dropoff_zone_key is in dim_zone', 'rows are those of silver_trips'])
)
SELECT table_name, unnest(rules) AS rule, 0 AS violations FROM kept
UNION ALL
SELECT 'quarantine_trips', 'rows do not resolve', count()
FROM ${quarantine_trips}
WHERE date_issue IS NULL
    AND pickup_location_id IN (FROM known) AND dropoff_location_id IN (FROM known)
