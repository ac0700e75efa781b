SELECT DATE '2023-12-01' + CAST(range AS INTEGER) AS date_key
FROM range(397)
