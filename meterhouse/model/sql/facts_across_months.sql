-- The facts of `raw` as a full build gives them.
WITH trips AS (FROM ${numbered_copies} WHERE copy_no = 1 AND resolves)
FROM ${fact_columns}
