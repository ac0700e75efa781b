WITH days AS (
    SELECT date_key, count(trip_sk) AS trips, ifnull(sum(total_amount), 0) AS revenue
    FROM ${calendar_days}
    LEFT JOIN ${fact_trip} ON pickup_date_key = date_key
    GROUP BY date_key
)
SELECT
    date_key,
    year(date_key)::SMALLINT AS year,
    quarter(date_key)::TINYINT AS quarter,
    month(date_key)::TINYINT AS month,
    monthname(date_key) AS month_name,
    day(date_key)::TINYINT AS day_of_month,
    weekofyear(date_key)::TINYINT AS iso_week,
    (isodow(date_key) % 7)::TINYINT AS day_of_week,
    dayname(date_key) AS day_name,
    isodow(date_key) > 5 AS is_weekend,
    trips,
    revenue,
    sum(trips) OVER (ORDER BY date_key ROWS 6 PRECEDING)::BIGINT AS trips_7d,
    sum(revenue) OVER (PARTITION BY last_day(date_key) ORDER BY date_key) AS revenue_month_to_date
FROM days
