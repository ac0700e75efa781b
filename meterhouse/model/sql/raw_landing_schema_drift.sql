WITH delivered AS (FROM trip_feed UNION ALL BY NAME FROM trip_feed_legacy)
FROM ${landed_rows}
