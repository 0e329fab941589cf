WITH fast AS (
    SELECT * FROM model_catalog ORDER BY avg_latency_ms, model LIMIT 2
), scores AS (
    SELECT use_case, model, avg(csat_score) AS score FROM inference_logs GROUP BY 1, 2
), targets AS (
    SELECT use_case, model AS target_model, avg_latency_ms AS target_latency_ms, cost_per_1k
    FROM (SELECT *, unnest(['code_gen', 'qa']) AS use_case FROM fast)
    LEFT JOIN scores USING (use_case, model)
    QUALIFY row_number() OVER (PARTITION BY use_case ORDER BY score DESC NULLS LAST, model) = 1
)
SELECT customer_id, use_case,
       count(*) AS calls,
       round(sum(latency_ms), 6) / count(latency_ms) AS avg_latency_ms,
       coalesce(round(sum(cost_usd), 6), 0) AS spend_usd,
       target_model, target_latency_ms,
       cost_per_1k * coalesce(sum(total_tokens), 0) / 1000 AS target_cost_usd
FROM inference_logs JOIN targets USING (use_case)
WHERE model NOT IN (SELECT model FROM fast)
  AND customer_id IN (
      SELECT customer_id FROM inference_logs GROUP BY 1 HAVING avg(csat_score) < 3.5
  )
GROUP BY customer_id, use_case, target_model, target_latency_ms, cost_per_1k
