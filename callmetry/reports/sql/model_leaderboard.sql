SELECT *, row_number() OVER (ORDER BY avg_csat DESC NULLS LAST, model)::INT AS position
FROM (
    SELECT model,
           sum(total_calls)::BIGINT AS total_calls,
           round_even(round(sum(avg_latency_ms), 6) / count(avg_latency_ms) * 1e3, 0) / 1e3
               AS avg_latency_ms,
           round_even(round(sum(avg_csat), 6) / count(avg_csat) * 1e3, 0) / 1e3 AS avg_csat,
           round_even(sum(total_cost_usd) * 1e3, 0) / 1e3 AS total_cost_usd,
           round_even(round(sum(error_rate_pct), 6) / count(*) * 1e3, 0) / 1e3 AS avg_error_rate_pct
    FROM (${daily_model_metrics})
    GROUP BY 1
)
