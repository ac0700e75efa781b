SELECT
    source_month,
    CASE WHEN NOT resolves THEN 'quarantine' WHEN clean THEN 'accepted' ELSE 'rejected' END AS route,
    count() AS row_count,
    sum(total_amount) AS total_amount
FROM ${judged_feed}
GROUP BY ALL
