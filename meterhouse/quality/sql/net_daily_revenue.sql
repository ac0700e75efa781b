SELECT
    pickup_date_key AS date_key,
    count() AS trips,
    count(refund_amount) AS reversed_trips,
    sum(total_amount) AS revenue,
    ifnull(sum(refund_amount), 0) AS refunds,
    sum(total_amount - ifnull(refund_amount, 0)) AS net_revenue
FROM ${fact_trip}
LEFT JOIN ${reversal_matching} USING (trip_sk)
GROUP BY pickup_date_key
