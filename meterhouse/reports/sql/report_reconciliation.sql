WITH fact AS ${fact_trip}
SELECT *, fact_trips - report_trips AS missing_trips, missing_trips = 0 AS reconciles
FROM (SELECT *, (SELECT count() FROM fact) AS fact_trips FROM ${report_sizes_of_fact})
