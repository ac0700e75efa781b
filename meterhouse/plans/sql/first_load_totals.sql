WITH raw AS ${raw_landing}, fact AS ${facts_across_months}
FROM ${month_totals}
