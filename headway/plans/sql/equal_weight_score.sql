WITH {{network}}, {{tracts}}, {{access}}
SELECT stop_id, composite_score, equal_weight_score, equal_weight_score - composite_score AS score_difference
FROM scores
