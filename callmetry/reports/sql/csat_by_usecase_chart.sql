SELECT *, row_number() OVER (ORDER BY weighted_csat NULLS LAST, use_case)::INT AS position
FROM (${usecase_scores})
