-- The gate report over `raw` and `fact`.
WITH counts (gate_no, gate, violations) AS (
    SELECT 1, 'check_source_month_populated', count() FROM raw WHERE length(source_month) = 0
    UNION ALL
    SELECT 2, 'assert_not_null_keys', count()
        - count(trip_sk || pickup_date_key || pickup_zone_key || dropoff_zone_key)
    FROM fact
    UNION ALL
    SELECT 3, 'assert_trip_sk_unique', count()
    FROM (FROM fact QUALIFY row_number() OVER (PARTITION BY trip_sk) = 2)
    UNION ALL
    SELECT 4, 'assert_payment_type', count() FROM fact
    WHERE payment_type_key < 0 OR payment_type_key > 6
    UNION ALL
    SELECT 5, 'assert_ranges', count() FROM fact
    WHERE trip_minutes < 0 OR trip_minutes > 300 OR trip_distance < 0 OR trip_distance > 100
    UNION ALL
    SELECT 6, 'assert_zone_fk', count() FROM fact
    ANTI JOIN zone_lookup ON locationid = pickup_zone_key
    UNION ALL
    SELECT 7, 'assert_date_fk', count() FROM fact
    ANTI JOIN ${calendar_days} ON date_key = pickup_date_key
    UNION ALL
    SELECT 8, 'assert_payment_type_fk', count() FROM fact
    ANTI JOIN payment_codes USING (payment_type_key)
    UNION ALL
    SELECT 9, 'assert_vendor_fk', count() FROM fact ANTI JOIN vendor_codes USING (vendor_key)
    UNION ALL
    SELECT 10, 'assert_dim_payment_type_seeded', abs(count() - 7) FROM payment_codes
    UNION ALL
    SELECT 11, 'assert_dim_vendor_seeded', abs(count() - 4) FROM vendor_codes
)
SELECT
    *,
    violations = 0 AS passed,
    gate_no IS NOT DISTINCT FROM (SELECT min(gate_no) FROM counts WHERE violations > 0) AS stops_run
FROM counts
