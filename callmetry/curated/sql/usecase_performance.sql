SELECT use_case, model,
       count(*) AS calls,
       round_even(sum(input_tokens) / count(input_tokens) * 1e4, 0) / 1e4 AS avg_input_tokens,
       round_even(sum(output_tokens) / count(output_tokens) * 1e4, 0) / 1e4 AS avg_output_tokens,
       round_even(round(sum(latency_ms), 6) / count(latency_ms) * 1e4, 0) / 1e4 AS avg_latency_ms,
       round_even(round(sum(cost_usd), 6) / count(cost_usd) * 1e4, 0) / 1e4 AS avg_cost_usd,
       round_even(sum(csat_score) / count(csat_score) * 1e4, 0) / 1e4 AS avg_csat,
       round_even(sum(is_success) / count(is_success) * 1e4, 0) / 1e4 AS success_rate
FROM inference_logs
WHERE use_case IS NOT NULL AND model IS NOT NULL
GROUP BY 1, 2
