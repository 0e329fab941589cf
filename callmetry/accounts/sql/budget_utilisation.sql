WITH charges AS (
    SELECT customer_id, monthly_budget_usd,
           timestamp::DATE AS day, date_trunc('month', timestamp)::DATE AS month,
           coalesce(round_even(cost_usd * 1e6, 0), 0)::HUGEINT AS micros
    FROM (${distinct_calls}) JOIN customer_profiles USING (customer_id)
    WHERE timestamp IS NOT NULL
)
SELECT customer_id, month,
       sum(micros) / 1e6 AS spend_usd,
       monthly_budget_usd,
       if(monthly_budget_usd > 0, spend_usd / monthly_budget_usd * 100, NULL) AS utilisation_pct,
       min(day) FILTER (so_far > round_even(monthly_budget_usd * 1e6, 0)) AS exceeded_on
FROM (
    SELECT *, sum(micros) OVER (PARTITION BY customer_id, month ORDER BY day) AS so_far FROM charges
)
GROUP BY customer_id, month, monthly_budget_usd
