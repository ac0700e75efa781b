WITH raw AS ${raw_landing}
FROM ${judged_rows}
