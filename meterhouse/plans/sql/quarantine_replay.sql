WITH raw AS ${raw_landing},
known AS (SELECT locationid FROM zone_lookup UNION SELECT locationid FROM zone_lookup_next),
trips AS (
    FROM ${numbered_copies}
    WHERE copy_no = 1 AND NOT resolves AND date_issue IS NULL
        AND pickup_location_id IN (FROM known) AND dropoff_location_id IN (FROM known)
)
FROM ${fact_columns}
