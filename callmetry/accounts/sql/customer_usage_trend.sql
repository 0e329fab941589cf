WITH calls AS (
    SELECT customer_id, timestamp::DATE AS day, year(timestamp) * 12 + month(timestamp) AS month
    FROM inference_logs WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), series AS (
    SELECT customer_id, (SELECT max(day) FROM calls) - max(day) AS idle_days,
           unnest(generate_series(min(month), (SELECT max(month) FROM calls))) AS month
    FROM calls GROUP BY 1
), counts AS (
    SELECT customer_id, idle_days, month, count(day) AS calls
    FROM series LEFT JOIN calls USING (customer_id, month) GROUP BY 1, 2, 3
)
SELECT customer_id,
       count(*)::INT AS months,
       arg_max(calls, month) AS latest_month_calls,
       (count(*) * sum(month * calls) - sum(month) * sum(calls))
           / nullif(count(*) * sum(month * month) - sum(month) * sum(month), 0) AS calls_slope,
       idle_days::INT AS idle_days
FROM counts
GROUP BY customer_id, counts.idle_days
