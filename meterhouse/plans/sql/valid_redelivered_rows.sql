FROM ${redelivered_rows}
WHERE source_month[6:] BETWEEN '01' AND '12'
