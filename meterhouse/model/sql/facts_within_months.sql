-- The facts of `raw` when each month is loaded alone.
WITH trips AS (FROM ${numbered_copies} WHERE copy_no_in_month = 1 AND resolves)
FROM ${fact_columns}
