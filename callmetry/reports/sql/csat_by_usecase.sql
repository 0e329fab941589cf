SELECT *, row_number() OVER (ORDER BY weighted_csat DESC NULLS LAST, use_case)::INT AS position
FROM (
    SELECT use_case, round_even(weighted_csat * 1e3, 0) / 1e3 AS weighted_csat
    FROM (${usecase_scores})
)
