WITH rates AS (${monthly_error_rates}),
grid AS (
    SELECT model, unnest((SELECT list(DISTINCT month) FROM rates)) AS month
    FROM (SELECT DISTINCT model FROM rates)
)
SELECT 'model_leaderboard' AS report, model AS row_key, avg_csat AS value
FROM (${model_leaderboard})
UNION ALL
SELECT 'csat_trend', month, weighted_csat FROM (${csat_trend})
UNION ALL
SELECT 'csat_trend_lift', 'all', lift_pct FROM (${csat_trend_lift})
UNION ALL
SELECT 'latency_csat_correlation', model, pearson_corr_latency_csat
FROM (${latency_csat_correlation})
UNION ALL
SELECT 'top_customers_by_spend', customer_id::VARCHAR, total_spend_usd
FROM (${top_customers_by_spend})
UNION ALL
SELECT 'csat_by_usecase', use_case, weighted_csat FROM (${csat_by_usecase})
UNION ALL
SELECT 'csat_whatif_summary', 'all', overall_lift FROM (${csat_whatif_summary})
UNION ALL
SELECT 'error_rate_heatmap', model || '|' || month, coalesce(rate, 0)
FROM grid LEFT JOIN rates USING (model, month)
