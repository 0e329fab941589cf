WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM customer_profiles
)
SELECT cohort_month, date_diff('month', cohort_month, timestamp::DATE)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size * 100 AS retention_pct
FROM members JOIN inference_logs USING (customer_id)
WHERE timestamp >= cohort_month
GROUP BY 1, 2, 3
