WITH days AS (
    SELECT timestamp::DATE AS date, model,
           round(sum(latency_ms), 6) / count(latency_ms) AS latency,
           sum(csat_score) / count(csat_score) AS csat,
           (1 - sum(is_success) / count(is_success)) * 100 AS error_rate
    FROM inference_logs WHERE timestamp IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2
)
SELECT date, model, metric, value,
       count(*) OVER history AS history_days,
       if(history_days >= 7, avg(value) OVER history, NULL) AS history_mean,
       if(history_days >= 7, stddev_samp(value) OVER history, NULL) AS history_stddev,
       coalesce(history_stddev > 1e-9 AND abs(value - history_mean) > 3 * history_stddev, false)
           AS is_anomaly
FROM (UNPIVOT days ON latency, csat, error_rate INTO NAME metric VALUE value)
WINDOW history AS (
    PARTITION BY model, metric ORDER BY date
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
