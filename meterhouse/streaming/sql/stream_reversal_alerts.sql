SELECT trip_sk, pickup_datetime, vendor_id, total_amount AS refund_amount
FROM ${silver_trips}
SEMI JOIN ${reversal_matching} USING (trip_sk)
