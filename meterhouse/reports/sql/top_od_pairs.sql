WITH fact AS ${fact_trip}
SELECT * EXCLUDE (pair_rank)
FROM ${ranked_pairs_of_fact}
WHERE pair_rank <= 10
