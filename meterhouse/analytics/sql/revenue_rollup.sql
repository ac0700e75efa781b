WITH totals AS (
    SELECT
        grouping(source_month) + grouping(borough) + grouping(pickup_zone_key) AS height,
        source_month, borough, pickup_zone_key,
        count() AS trips, sum(total_amount) AS revenue, sum(trip_distance) AS miles
    FROM ${fact_trip}
    JOIN zone_lookup ON locationid = pickup_zone_key
    GROUP BY ROLLUP (source_month, borough, pickup_zone_key)
)
SELECT
    ['zone', 'borough', 'month', 'all'][child.height + 1] AS level,
    child.* EXCLUDE (height),
    100 * child.trips / parent.trips AS parent_share_pct
FROM totals AS child
LEFT JOIN totals AS parent ON parent.height = child.height + 1
    AND (parent.source_month = child.source_month) IS NOT FALSE
    AND (parent.borough = child.borough) IS NOT FALSE
