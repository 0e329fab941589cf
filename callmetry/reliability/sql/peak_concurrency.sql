WITH calls AS (
    SELECT model, timestamp, epoch_us(timestamp)::HUGEINT * 1000 AS start_ns,
           start_ns + round(latency_ms * 1e6)::HUGEINT AS end_ns
    FROM (${distinct_calls})
    WHERE timestamp IS NOT NULL AND model IS NOT NULL AND latency_ms > 0
), levels AS (
    SELECT model, timestamp, sum(change) OVER (PARTITION BY model ORDER BY moment) AS in_flight
    FROM (
        SELECT model, timestamp, start_ns AS moment, 1 AS change FROM calls
        UNION ALL
        SELECT model, NULL, end_ns, -1 FROM calls
    )
)
SELECT timestamp::DATE AS date, model,
       count(*) AS calls,
       max(in_flight)::BIGINT AS peak_in_flight,
       first(timestamp ORDER BY in_flight DESC, timestamp) AS peak_at
FROM levels
WHERE timestamp IS NOT NULL
GROUP BY 1, 2
