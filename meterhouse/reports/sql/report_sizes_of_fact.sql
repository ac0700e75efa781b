-- The rows and trips in each standard report over `fact`.
WITH named AS ${named_facts}
SELECT 'daily_metrics' AS report, count() AS report_rows, ifnull(sum(trips), 0)::BIGINT AS report_trips
FROM ${daily_report_of_fact}
UNION ALL
SELECT 'top_od_pairs', count(), ifnull(sum(trips), 0)::BIGINT
FROM ${ranked_pairs_of_fact}
WHERE pair_rank <= 10
UNION ALL
SELECT 'tip_rate_by_borough_hour', count(), ifnull(sum(trips), 0)::BIGINT
FROM ${tip_report_of_fact}
UNION ALL
SELECT 'payment_share', count(DISTINCT (source_month, payment_type_name)), count()
FROM named
WHERE payment_type_name IS NOT NULL
UNION ALL
SELECT 'vendor_share', count(DISTINCT vendor_name), count(vendor_name)
FROM named
