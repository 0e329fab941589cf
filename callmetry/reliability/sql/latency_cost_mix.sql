SELECT model,
       coalesce(latency_tier, 'unknown') AS latency_tier,
       coalesce(cost_bucket, 'unknown') AS cost_bucket,
       count(*) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY model) * 100 AS share_pct,
       sum(csat_score) / count(csat_score) AS avg_csat,
       avg(output_tokens / nullif(total_tokens, 0)) AS avg_token_efficiency
FROM (${enriched_logs})
WHERE model IS NOT NULL
GROUP BY 1, 2, 3
