WITH measured AS (
    SELECT model, timestamp::DATE AS day, latency_ms AS latency, csat_score::DOUBLE AS csat,
           cost_usd AS cost, (1 - is_success) * 1e2 AS error_rate
    FROM inference_logs
), days AS (
    SELECT model, metric, day, count(*) AS calls, sum(value) AS total
    FROM (UNPIVOT measured ON latency, csat, cost, error_rate INTO NAME metric VALUE value)
    GROUP BY 1, 2, 3
), covered AS (
    SELECT experiment_id, calls, total,
           day - start_date BETWEEN -duration_days AND -1 AS is_before,
           day - start_date BETWEEN 0 AND duration_days - 1 AS is_during
    FROM model_experiments LEFT JOIN days USING (model, metric)
    WHERE model IS NOT NULL AND start_date IS NOT NULL AND duration_days > 0
      AND metric IN ('latency', 'csat', 'cost', 'error_rate')
)
SELECT experiment_id,
       coalesce(sum(calls) FILTER (is_before), 0)::BIGINT AS calls_before,
       round(sum(total) FILTER (is_before), 6) / calls_before AS mean_before,
       coalesce(sum(calls) FILTER (is_during), 0)::BIGINT AS calls_during,
       round(sum(total) FILTER (is_during), 6) / calls_during AS mean_during
FROM covered
GROUP BY 1
