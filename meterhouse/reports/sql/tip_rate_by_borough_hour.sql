WITH fact AS ${fact_trip}
FROM ${tip_report_of_fact}
