-- The tip report over `fact`. Whole numbers round the incidence, so that a half is exact.
SELECT
    pickup_borough AS borough,
    pickup_hour,
    count() AS trips,
    ((2000 * count(tip) + trips) // (2 * trips)) / 10 AS tip_incidence_pct,
    (100 * sum(tip) / sum(if(tip IS NULL, 0, fare_amount))).round(2) AS tip_rate_when_tipped_pct,
    (100 * sum(tip_amount) / sum(fare_amount)).round(2) AS blended_tip_rate_pct
FROM (SELECT *, if(tip_amount > 0, tip_amount, NULL) AS tip FROM ${named_facts})
WHERE records_tip AND pickup_borough <> 'N/A' AND pickup_borough <> 'Unknown'
GROUP BY pickup_borough, pickup_hour
HAVING trips >= 100
