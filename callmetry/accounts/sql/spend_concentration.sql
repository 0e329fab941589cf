SELECT customer_id, micros / 1e6 AS spend_usd,
       row_number() OVER by_spend AS position,
       sum(micros) OVER by_spend / nullif(sum(micros) OVER (), 0) * 100 AS cumulative_share_pct
FROM (
    SELECT customer_id, sum(coalesce(round_even(cost_usd * 1e6, 0), 0)::HUGEINT) AS micros
    FROM (${distinct_calls}) WHERE customer_id IS NOT NULL GROUP BY 1
)
WINDOW by_spend AS (ORDER BY micros DESC, customer_id)
