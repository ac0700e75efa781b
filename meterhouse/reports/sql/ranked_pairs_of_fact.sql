-- Every month's pairs of zone names in `fact`, numbered from the busiest.
SELECT
    *,
    rank() OVER (PARTITION BY source_month ORDER BY -trips, pickup_zone, dropoff_zone)::INTEGER
        AS pair_rank
FROM (
    SELECT source_month, pickup_zone, dropoff_zone, count() AS trips
    FROM ${named_facts}
    GROUP BY ALL
)
