-- Here and in the other definitions, round(sum(x), 6) removes the noise of adding doubles.
SELECT timestamp::DATE AS date, model,
       count(*) AS total_calls,
       coalesce(sum(is_success), 0)::BIGINT AS success_calls,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
       round_even(round(sum(latency_ms), 6) / count(latency_ms) * 1e3, 0) / 1e3 AS avg_latency_ms,
       round_even(quantile_cont(latency_ms, 0.95) * 1e3, 0) / 1e3 AS p95_latency_ms,
       round_even(coalesce(round(sum(cost_usd), 6), 0) * 1e3, 0) / 1e3 AS total_cost_usd,
       round_even(sum(csat_score) / count(csat_score) * 1e3, 0) / 1e3 AS avg_csat,
       round_even((total_calls - success_calls::DOUBLE) / total_calls * 100 * 1e2, 0) / 1e2
           AS error_rate_pct
FROM inference_logs
WHERE timestamp IS NOT NULL AND model IS NOT NULL
GROUP BY 1, 2
