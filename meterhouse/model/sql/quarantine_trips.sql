SELECT COLUMNS(lambda name: name NOT SIMILAR TO
    'bad_.*|clean|resolves|zones|trip_minutes|pickup_date|pickup_hour|trip_sk')
FROM ${judged_feed}
WHERE NOT resolves
