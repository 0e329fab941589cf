SELECT * EXCLUDE (position, exact_csat),
       row_number() OVER (ORDER BY exact_csat DESC NULLS LAST, model)::INT AS position
FROM (${model_leaderboard})
JOIN (
    SELECT model, round(sum(avg_csat), 6) / count(avg_csat) AS exact_csat
    FROM (${daily_model_metrics}) GROUP BY 1
) USING (model)
