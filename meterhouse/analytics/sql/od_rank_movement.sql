WITH fact AS ${fact_trip},
ranked AS ${ranked_pairs_of_fact},
leaders AS (
    SELECT
        source_month, pair_rank, pickup_zone, dropoff_zone, trips,
        (SELECT max(source_month) FROM fact WHERE source_month < ranked.source_month)
            AS previous_month
    FROM ranked
    WHERE pair_rank <= 10
)
SELECT
    leaders.*,
    earlier.pair_rank AS previous_rank,
    if(previous_month IS NULL, NULL, ifnull(earlier.trips, 0)) AS previous_trips
FROM leaders
LEFT JOIN ranked AS earlier ON earlier.source_month = previous_month
    AND earlier.pickup_zone IS NOT DISTINCT FROM leaders.pickup_zone
    AND earlier.dropoff_zone IS NOT DISTINCT FROM leaders.dropoff_zone
