WITH calls AS (
    SELECT *, date_trunc('hour', timestamp) AS hour
    FROM (${distinct_calls}) WHERE timestamp IS NOT NULL AND model IS NOT NULL
), bad_hours AS (
    SELECT model, hour, lag(hour) OVER (PARTITION BY model ORDER BY hour) AS hour_before
    FROM calls GROUP BY 1, 2
    HAVING count(*) >= 5 AND 5 * count(*) FILTER (is_success = 0) >= count(*)
), numbered AS (
    SELECT model, hour,
           count(*) FILTER (hour > hour_before + INTERVAL 1 HOUR)
               OVER (PARTITION BY model ORDER BY hour) AS incident
    FROM bad_hours
)
SELECT model, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS calls,
       count(*) FILTER (is_success = 0) AS failures,
       count(DISTINCT customer_id) FILTER (is_success = 0) AS customers_hit
FROM calls JOIN numbered USING (model, hour)
GROUP BY model, incident
