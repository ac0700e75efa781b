WITH stored AS ${fact_trip},
changes AS (
    WITH raw AS (FROM ${redelivered_rows} WHERE source_month <> '')
    FROM ${facts_across_months}
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN changes USING (trip_sk)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (trip_sk)
UNION ALL
SELECT *, 'unchanged' FROM (FROM changes INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM changes EXCEPT FROM stored) SEMI JOIN stored USING (trip_sk)
