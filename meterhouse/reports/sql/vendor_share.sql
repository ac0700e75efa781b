WITH fact AS ${fact_trip},
listed AS (SELECT *, count() OVER () AS whole FROM ${named_facts} WHERE vendor_name IS NOT NULL)
SELECT vendor_name, count() AS trips, ((2000000 * trips + whole) // (2 * whole)) / 10000 AS share_pct
FROM listed
GROUP BY vendor_name, whole
