WITH fact AS ${fact_trip}
FROM ${daily_report_of_fact}
