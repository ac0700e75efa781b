SELECT 'trip_feed' AS feed, *
FROM (WITH delivered AS (FROM trip_feed) FROM ${files_of_delivery})
UNION ALL
SELECT 'trip_feed_legacy', *
FROM (WITH delivered AS (FROM trip_feed_legacy) FROM ${files_of_delivery})
UNION ALL
SELECT 'trip_redelivery', *
FROM (WITH delivered AS (FROM trip_redelivery) FROM ${files_of_delivery})
