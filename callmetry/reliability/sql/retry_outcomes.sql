WITH calls AS (
    SELECT model, is_success,
           lead(timestamp) OVER in_order <= timestamp + INTERVAL 60 SECONDS AS retried,
           lead(model) OVER in_order = model AS same,
           lead(is_success) OVER in_order = 1 AS recovered
    FROM (${distinct_calls})
    WHERE timestamp IS NOT NULL AND customer_id IS NOT NULL
      AND use_case IS NOT NULL AND model IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id, use_case ORDER BY timestamp, log_id)
)
SELECT model,
       count(*) AS failures,
       count(*) FILTER (retried AND same) AS same_model_retries,
       count(*) FILTER (retried AND same AND recovered) AS same_model_recovered,
       count(*) FILTER (retried AND NOT same) AS fallback_retries,
       count(*) FILTER (retried AND NOT same AND recovered) AS fallback_recovered,
       (same_model_recovered + fallback_recovered) / failures * 100 AS error_reduction_pct
FROM calls
WHERE is_success = 0
GROUP BY 1
