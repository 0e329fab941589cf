SELECT *,
       timestamp::DATE AS date,
       hour(timestamp)::INT AS hour,
       weekofyear(timestamp)::INT AS week,
       month(timestamp)::INT AS month,
       CASE WHEN cost_usd <= 1e-3 THEN 'micro' WHEN cost_usd <= 1e-2 THEN 'low'
            WHEN cost_usd <= 1e-1 THEN 'medium' WHEN cost_usd > 1e-1 THEN 'high'
       END AS cost_bucket,
       CASE WHEN latency_ms <= 300 THEN 'fast' WHEN latency_ms <= 1000 THEN 'normal'
            WHEN latency_ms <= 3000 THEN 'slow' WHEN latency_ms > 3000 THEN 'timeout'
       END AS latency_tier,
       round_even(output_tokens / nullif(total_tokens, 0) * 1e4, 0) / 1e4 AS token_efficiency
FROM inference_logs
