WITH calls AS (
    SELECT *, date_trunc('week', timestamp)::DATE AS week_start
    FROM inference_logs WHERE timestamp IS NOT NULL AND model IS NOT NULL
), accounts AS (
    SELECT customer_id, week_start, model,
           count(*) AS calls,
           count(*) FILTER (is_success = 0) AS failures,
           coalesce(round(sum(cost_usd), 6), 0) AS spend_usd,
           sum(csat_score) / count(csat_score) AS avg_csat
    FROM calls JOIN customer_profiles USING (customer_id) GROUP BY 1, 2, 3
), everyone AS (
    SELECT week_start, model, sum(csat_score) / count(csat_score) AS model_csat
    FROM calls GROUP BY 1, 2
)
SELECT this.*, coalesce(earlier.calls, 0) AS previous_calls, earlier.avg_csat AS previous_csat,
       model_csat
FROM accounts this
JOIN everyone USING (week_start, model)
LEFT JOIN accounts earlier
       ON earlier.customer_id = this.customer_id AND earlier.model = this.model
      AND earlier.week_start = this.week_start - 7
