WITH data_lines AS (
    FROM zone_csv_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name) AND line_text <> ''
),
cut AS (
    SELECT
        line_id, file_name,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
        [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN written]
            AS texts,
        len(written) = 4 AND array_to_string(written, ',') = line_text
            AND ifnull(texts[1], '0') SIMILAR TO '[0-9]{1,9}' AS sound,
        if(sound, texts, NULL) AS fields
    FROM data_lines
),
judged AS (
    SELECT
        line_id, file_name, fields[1]::INTEGER AS location_id, fields[2] AS borough,
        fields[3] AS zone, fields[4] AS service_zone,
        CASE
            WHEN sound IS NOT TRUE THEN 'malformed'
            WHEN location_id IS NULL THEN 'null_key'
            WHEN count() OVER (PARTITION BY file_name, location_id) > 1 THEN 'duplicate_key'
            WHEN borough IS NULL THEN 'null_borough'
        END AS issue
    FROM cut
)
SELECT *, count(issue) OVER (PARTITION BY file_name) = 0 AS file_accepted
FROM judged
