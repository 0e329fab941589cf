WITH observed AS (
    SELECT date_trunc('month', timestamp) AS month, model,
           unnest(['input_tokens', 'output_tokens', 'latency_ms', 'cost_usd', 'csat_score'])
               AS measure,
           unnest([input_tokens, output_tokens, latency_ms, cost_usd, csat_score]) AS x
    FROM (${distinct_calls}) WHERE timestamp IS NOT NULL AND model IS NOT NULL
),
sides AS (
    SELECT (month + to_months(age))::DATE AS month, model, measure, x, age
    FROM observed, (VALUES (0), (1)) AS ages(age) WHERE x IS NOT NULL
),
gaps AS (
    SELECT month, model, measure, x,
           sum(1 - age) OVER whole AS n, sum(age) OVER whole AS m,
           abs(sum(1 - age) OVER below * m - sum(age) OVER below * n) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY month, model, measure),
           below AS (PARTITION BY month, model, measure ORDER BY x)
)
SELECT month, model, measure, n::BIGINT AS calls, m::BIGINT AS previous_calls,
       gap / (n * m) AS distance, x AS shift_at,
       distance > 163e-2 * sqrt((n + m) / (n * m)) AS drifted
FROM gaps
WHERE n > 0 AND m > 0
QUALIFY row_number() OVER (PARTITION BY month, model, measure ORDER BY gap DESC, x) = 1
