WITH delivery AS ${valid_redelivered_rows},
new_raw AS ${raw_after_reload},
new_fact AS ${fact_after_reload},
new_quarantine AS (WITH raw AS (FROM new_raw) FROM ${judged_rows} WHERE NOT resolves)
SELECT 'built' AS phase, * FROM (
    WITH fact AS ${fact_trip}, quarantine AS ${quarantine_trips}, raw AS ${raw_landing}
    FROM ${object_census}
)
UNION ALL
SELECT 'backfilled', * FROM (
    WITH raw AS (FROM new_raw), fact AS (FROM new_fact), quarantine AS (FROM new_quarantine)
    FROM ${object_census}
)
UNION ALL
FROM (
    WITH raw AS (FROM new_raw WHERE source_month <> '2024-02'),
    fact AS (FROM new_fact WHERE source_month <> '2024-02'),
    quarantine AS (FROM new_quarantine WHERE source_month <> '2024-02'),
    merged AS (
        FROM zone_lookup_next
        UNION ALL FROM zone_lookup ANTI JOIN zone_lookup_next USING (locationid)
    )
    SELECT 'deleted', * FROM ${object_census}
    UNION ALL
    SELECT 'rezoned', * FROM (WITH zone_lookup AS (FROM merged) FROM ${object_census})
)
