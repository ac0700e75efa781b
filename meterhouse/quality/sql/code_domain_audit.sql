WITH raw AS (FROM ${raw_landing} UNION ALL FROM ${redelivered_rows}),
judged AS ${judged_rows},
mentions (domain, code, code_name, clean, source_month) AS (
    SELECT 'payment_type', payment_type, NULL, clean, source_month FROM judged
    UNION ALL SELECT 'vendor', vendor_id, NULL, clean, source_month FROM judged
    UNION ALL SELECT 'payment_type', payment_type_key, payment_type_name, NULL, NULL FROM payment_codes
    UNION ALL SELECT 'vendor', vendor_key, vendor_name, NULL, NULL FROM vendor_codes
)
SELECT
    domain, code,
    max(code_name) AS code_name,
    count(clean) AS raw_rows,
    count() FILTER (clean) AS clean_rows,
    min(source_month) FILTER (source_month <> '') AS first_month,
    CASE WHEN count(code_name) = 0 THEN 'unlisted' WHEN raw_rows = 0 THEN 'unused' ELSE 'used' END
        AS status
FROM mentions
GROUP BY domain, code
