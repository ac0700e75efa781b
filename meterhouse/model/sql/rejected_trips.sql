SELECT COLUMNS(lambda name: name NOT SIMILAR TO
    '.*_issue|clean|resolves|zones|pickup_date|pickup_hour|trip_sk')
FROM ${judged_feed}
WHERE NOT clean
