WITH facts AS (
    SELECT
        *,
        100 * sum(ifnull(tip_amount, 0)) OVER vendor / sum(fare_amount) OVER vendor AS vendor_rate
    FROM ${fact_trip}
    LEFT JOIN payment_codes USING (payment_type_key)
    WINDOW vendor AS (PARTITION BY vendor_key)
)
SELECT
    vendor_key, payment_type_key, records_tip,
    count() AS trips,
    count() FILTER (tip_amount > 0) AS tipped_trips,
    100 * sum(ifnull(tip_amount, 0)) / sum(fare_amount) AS tip_rate_pct,
    any_value(vendor_rate) AS vendor_tip_rate_pct
FROM facts
GROUP BY ALL
