SELECT month, model,
       if(error_type IN ('timeout', 'rate_limit', 'context_length', 'server_error'),
          error_type, 'other') AS error_kind,
       count(*) AS errors,
       count(*) / max(all_calls) * 100 AS rate_pct,
       count(DISTINCT customer_id) AS customers,
       coalesce(round(sum(cost_usd), 6), 0) AS wasted_cost_usd,
       sum(csat_score) / count(csat_score) AS avg_csat
FROM (
    SELECT *, date_trunc('month', timestamp)::DATE AS month,
           count(*) OVER (PARTITION BY date_trunc('month', timestamp), model) AS all_calls
    FROM inference_logs WHERE timestamp IS NOT NULL AND model IS NOT NULL
)
WHERE error_type IS NOT NULL
GROUP BY 1, 2, 3
