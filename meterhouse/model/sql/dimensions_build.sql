SELECT
    'dim_zone' AS dimension, locationid::TEXT AS member_key, zone_name AS member_name,
    borough AS member_group, NULL::BOOLEAN AS flag
FROM zone_lookup
UNION ALL
SELECT 'dim_date', date_key::TEXT, dayname(date_key), monthname(date_key), isodow(date_key) > 5
FROM ${calendar_days}
UNION ALL
SELECT
    'dim_payment_type', payment_type_key::TEXT, payment_type_name,
    if(is_metered, 'metered', 'unmetered'), records_tip
FROM payment_codes
UNION ALL
SELECT 'dim_vendor', vendor_key::TEXT, vendor_name, NULL, NULL
FROM vendor_codes
