SELECT DISTINCT customer_id, timestamp::DATE AS date,
       count(*) OVER seven_days AS calls_7d,
       sum(csat_score) OVER seven_days / count(csat_score) OVER seven_days AS csat_7d,
       coalesce(csat_7d < 3, false) AS needs_outreach
FROM inference_logs
WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW seven_days AS (
    PARTITION BY customer_id ORDER BY timestamp::DATE RANGE INTERVAL 6 DAYS PRECEDING
)
