WITH segments AS (
    SELECT customer_id, coalesce(industry, 'unknown') AS i, coalesce(plan, 'unknown') AS p,
           coalesce(region, 'unknown') AS r
    FROM customer_profiles
)
SELECT grouping(i, p, r)::INT AS grouping_level,
       coalesce(i, 'all') AS industry, coalesce(p, 'all') AS plan, coalesce(r, 'all') AS region,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (log_id IS NOT NULL) AS active_customers,
       count(log_id) AS calls,
       coalesce(round(sum(cost_usd), 6), 0) AS spend_usd,
       sum(csat_score) / count(csat_score) AS avg_csat
FROM segments LEFT JOIN inference_logs USING (customer_id)
GROUP BY CUBE (i, p, r)
HAVING customers > 0
