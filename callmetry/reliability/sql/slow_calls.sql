SELECT DISTINCT log_id, timestamp::DATE AS date, model, customer_id, latency_ms,
       quantile_cont(latency_ms, 0.95) OVER one_day AS p95_latency_ms
FROM inference_logs
WHERE timestamp IS NOT NULL AND model IS NOT NULL AND latency_ms IS NOT NULL
WINDOW one_day AS (PARTITION BY timestamp::DATE, model)
-- Ranks decide, because interpolating between two equal doubles need not give that double.
QUALIFY 20 * (rank() OVER (one_day ORDER BY latency_ms) - 1) > 19 * (count(*) OVER one_day - 1)
