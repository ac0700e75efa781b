SELECT
    pickup_date AS date_key,
    count() FILTER (change = 'added') AS added_trips,
    count() FILTER (change = 'removed') AS removed_trips,
    count() FILTER (change = 'changed') AS changed_trips,
    added_trips - removed_trips AS trips_change,
    ifnull(sum(total_amount) FILTER (change = 'added'), 0)
        - ifnull(sum(total_amount) FILTER (change = 'removed'), 0) AS revenue_change
FROM ${redelivery_diff}
GROUP BY pickup_date
