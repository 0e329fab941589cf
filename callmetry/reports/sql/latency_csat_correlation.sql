SELECT *, row_number() OVER (ORDER BY pearson_corr_latency_csat NULLS LAST, model)::INT AS position
FROM (
    SELECT model,
           CASE WHEN count(DISTINCT avg_latency_ms) FILTER (avg_csat IS NOT NULL) > 1
                 AND count(DISTINCT avg_csat) FILTER (avg_latency_ms IS NOT NULL) > 1
                THEN round_even(corr(avg_latency_ms, avg_csat) * 1e4, 0) / 1e4
           END AS pearson_corr_latency_csat
    FROM (${daily_model_metrics})
    GROUP BY 1
)
