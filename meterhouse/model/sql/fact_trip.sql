WITH raw AS ${raw_landing}
FROM ${facts_across_months}
