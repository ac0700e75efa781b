WITH delivery AS ${valid_redelivered_rows},
raw AS (FROM ${raw_after_reload} WHERE source_month[6:] BETWEEN '01' AND '12'),
fact AS ${facts_within_months}
SELECT
    *, if(source_month IN (SELECT source_month FROM delivery), 'trip_redelivery', 'trip_feed') AS feed
FROM ${month_totals}
