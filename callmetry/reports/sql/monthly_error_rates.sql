SELECT model, month(date) AS month,
       round_even(round(sum(error_rate_pct), 6) / count(*) * 1e2, 0) / 1e2 AS rate
FROM (${daily_model_metrics})
GROUP BY 1, 2
