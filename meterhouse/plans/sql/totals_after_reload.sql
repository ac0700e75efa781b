WITH fact AS ${fact_after_reload}, raw AS ${raw_after_reload}
FROM ${month_totals}
