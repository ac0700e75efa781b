WITH raw AS ${raw_landing}
SELECT 'fact' AS target, *
FROM (WITH fact AS ${facts_across_months} FROM ${gates_of_fact})
UNION ALL
SELECT 'unchecked', *
FROM (WITH trips AS ${judged_rows}, fact AS ${fact_columns} FROM ${gates_of_fact})
