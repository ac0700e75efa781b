WITH delivery AS ${valid_redelivered_rows},
before AS (
    SELECT trip_sk, count() AS copies FROM ${fact_after_reload}
    WHERE source_month <> '2024-02' GROUP BY ALL
),
remaining AS (FROM ${raw_after_reload} WHERE source_month <> '2024-02')
SELECT rebuilt.*, ifnull(copies, 0) AS copies_before
FROM (WITH raw AS (FROM remaining) FROM ${facts_across_months}) AS rebuilt
LEFT JOIN before USING (trip_sk)
