-- The raw table once the months in `delivery` have been reloaded.
FROM ${raw_landing} ANTI JOIN delivery USING (source_month)
UNION ALL
FROM delivery
