-- The fact once the months in `delivery` have been reloaded.
FROM ${fact_trip} ANTI JOIN delivery USING (source_month)
UNION ALL
FROM (WITH raw AS (FROM delivery) FROM ${facts_within_months})
