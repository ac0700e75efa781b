WITH delivered AS (FROM trip_feed)
FROM ${landed_rows}
