SELECT customer_id, date_trunc('month', timestamp)::DATE AS month,
       coalesce(calls.model, 'unknown') AS model,
       count(*) AS calls,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
       coalesce(round(sum(cost_usd), 6), 0) AS charged_usd,
       coalesce(max(cost_per_1k) * sum(total_tokens) FILTER (cost_per_1k IS NOT NULL) / 1000, 0)
           AS list_usd,
       count(*) - count(cost_per_1k * total_tokens) AS unpriced_calls
FROM (${distinct_calls}) calls LEFT JOIN model_catalog ON calls.model = model_catalog.model
WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
