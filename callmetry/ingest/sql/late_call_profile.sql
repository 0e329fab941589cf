-- For logs that fit into one range of ids.
WITH neighbourhoods AS (
    SELECT timestamp::DATE AS day,
           list_sort(list_slice(
               list(timestamp::DATE) OVER (ORDER BY log_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING),
               1, 2 * row_number() OVER (ORDER BY log_id) - 1)) AS nearby
    FROM (${distinct_calls}) WHERE timestamp IS NOT NULL
),
arrivals AS (
    SELECT date_trunc('month', day)::DATE AS month,
           greatest(nearby[(len(nearby) + 1) // 2] - day, 0)::INT AS days_late
    FROM neighbourhoods
)
SELECT month, days_late, count(*) AS calls,
       sum(count(*)) OVER (PARTITION BY month ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY month) * 100 AS complete_pct
FROM arrivals
GROUP BY 1, 2
