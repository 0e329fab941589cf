WITH calls AS (
    SELECT *, hour(timestamp) AS hour
    FROM inference_logs WHERE timestamp IS NOT NULL AND model IS NOT NULL
), hours AS (
    SELECT model, unnest(range(24)) AS hour FROM (SELECT DISTINCT model FROM calls)
)
SELECT model, hour::INT AS hour,
       count(log_id) AS calls,
       count(*) FILTER (is_success = 0) AS failures,
       failures / nullif(count(log_id), 0) * 100 AS error_rate_pct,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM hours LEFT JOIN calls USING (model, hour)
GROUP BY 1, 2
