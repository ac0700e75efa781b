WITH delivered AS (FROM trip_redelivery)
FROM ${landed_rows}
