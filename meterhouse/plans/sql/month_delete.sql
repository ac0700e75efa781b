FROM ${first_load_totals}
WHERE source_month <> '2024-02'
