WITH leaderboard AS (${model_leaderboard}), summary AS (${csat_whatif_summary})
SELECT 'leaderboard' AS chart, 'avg_csat' AS series, model AS x, avg_csat AS value FROM leaderboard
UNION ALL
SELECT 'leaderboard', 'avg_latency_ms', model, avg_latency_ms FROM leaderboard
UNION ALL
SELECT 'leaderboard', 'cost_k_usd', model, total_cost_usd / 1000 FROM leaderboard
UNION ALL
SELECT 'csat_trend', model, strftime(month, '%Y-%m'), weighted_csat FROM (${csat_trend_by_model})
UNION ALL
SELECT 'csat_by_usecase', 'weighted_csat', use_case, weighted_csat FROM (${usecase_scores})
UNION ALL
SELECT 'csat_distribution', series, bin::VARCHAR, density FROM (${csat_histogram})
UNION ALL
SELECT 'csat_distribution', 'baseline', 'mean', clipped_baseline FROM summary
UNION ALL
SELECT 'csat_distribution', 'improved', 'mean', clipped_improved FROM summary
UNION ALL
SELECT 'csat_distribution', 'lift', 'pct', clipped_lift FROM summary
UNION ALL
SELECT 'daily_volume', 'calls_k', date::VARCHAR, total_calls / 1000 FROM (${daily_volume})
