WITH stored AS ${raw_landing},
later AS (FROM trip_redelivery UNION ALL BY NAME FROM trip_feed_legacy),
in_files AS (
    WITH delivered AS (
        FROM later UNION ALL BY NAME FROM trip_feed ANTI JOIN later USING (source_file)
    )
    FROM ${landed_rows}
),
tallied (source_month, kind) AS (
    SELECT source_month, 'file' FROM in_files
    UNION ALL SELECT source_month, 'stored' FROM stored
    UNION ALL SELECT source_month, 'missing' FROM (FROM in_files EXCEPT ALL FROM stored)
    UNION ALL SELECT source_month, 'surplus' FROM (FROM stored EXCEPT ALL FROM in_files)
)
SELECT
    source_month,
    count() FILTER (kind = 'file') AS file_rows,
    count() FILTER (kind = 'stored') AS stored_rows,
    count() FILTER (kind = 'missing') AS missing_rows,
    count() FILTER (kind = 'surplus') AS surplus_rows,
    CASE
        WHEN stored_rows = 0 THEN 'not_loaded'
        WHEN file_rows = 0 THEN 'no_file'
        WHEN missing_rows + surplus_rows > 0 THEN 'stale'
        ELSE 'ok'
    END AS status
FROM tallied
GROUP BY source_month
