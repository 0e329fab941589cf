WITH visits AS (
    SELECT DISTINCT customer_id, timestamp::DATE AS day,
           min(timestamp::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM inference_logs WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM visits
)
SELECT date,
       count(DISTINCT customer_id) FILTER (day = date) AS active_1d,
       count(DISTINCT customer_id) FILTER (day > date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       count(DISTINCT customer_id) FILTER (first_day = date) AS new_customers
FROM calendar LEFT JOIN visits ON day <= date AND day > date - 30
GROUP BY 1
