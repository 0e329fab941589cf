SELECT month, model,
       count(*) AS calls,
       count(*) FILTER (is_success = 0) AS failures,
       failures / (calls * 5 / 100) * 100 AS budget_used_pct,
       min(timestamp::DATE) FILTER (failed_so_far * 20 > month_calls) AS exhausted_on
FROM (
    SELECT *, date_trunc('month', timestamp)::DATE AS month,
           count(*) OVER one_month AS month_calls,
           count(*) FILTER (is_success = 0) OVER (one_month ORDER BY timestamp) AS failed_so_far
    FROM (${distinct_calls})
    WHERE timestamp IS NOT NULL AND model IS NOT NULL
    WINDOW one_month AS (PARTITION BY date_trunc('month', timestamp), model)
)
GROUP BY 1, 2
