WITH filed AS (
    SELECT vendor_id, source_month, if(pickup_datetime < '2024-08-15', pickup_datetime, NULL) AS pickup
    FROM ${raw_landing}
    WHERE source_month[6:] BETWEEN '01' AND '12'
),
newest (scope, vendor_key, newest_month, latest_pickup) AS (
    SELECT 'all', NULL, max(source_month), max(pickup) FROM filed
    UNION ALL
    SELECT 'vendor', vendor_key, max(source_month), max(pickup)
    FROM vendor_codes LEFT JOIN filed ON vendor_id = vendor_key
    GROUP BY vendor_key
)
SELECT
    scope, vendor_key, newest_month,
    datediff('month', (newest_month || '-01')::DATE, DATE '2024-08-01')::INTEGER AS months_behind,
    latest_pickup,
    (months_behind IN (0, 1, 2)) IS TRUE AS passed
FROM newest
