WITH pauses AS (
    SELECT *,
           timestamp - lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) AS pause
    FROM (${distinct_calls}) WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 30 MINUTES)
               OVER (PARTITION BY customer_id ORDER BY timestamp) AS session
    FROM pauses
)
SELECT customer_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS calls,
       count(*) FILTER (is_success = 0) AS failures,
       count(DISTINCT model) AS models,
       coalesce(round(sum(cost_usd), 6), 0) AS spend_usd,
       sum(csat_score) / count(csat_score) AS avg_csat
FROM numbered
GROUP BY customer_id, session
