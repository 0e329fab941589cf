WITH spend AS (
    SELECT customer_id, date_trunc('month', timestamp)::DATE AS month,
           sum(coalesce(round_even(cost_usd * 1e6, 0), 0)::HUGEINT) AS micros,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM (${distinct_calls})
    WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2
), carried AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, micros AS opening FROM spend
)
SELECT month,
       coalesce(sum(opening), 0) / 1e6 AS opening_usd,
       coalesce(sum(micros) FILTER (is_first), 0) / 1e6 AS new_usd,
       coalesce(sum(micros) FILTER (opening IS NULL AND NOT is_first), 0) / 1e6 AS returned_usd,
       coalesce(sum(micros - opening) FILTER (micros > opening), 0) / 1e6 AS expanded_usd,
       coalesce(sum(micros - opening) FILTER (micros < opening), 0) / 1e6 AS contracted_usd,
       coalesce(sum(-opening) FILTER (micros IS NULL), 0) / 1e6 AS lost_usd,
       coalesce(sum(micros), 0) / 1e6 AS closing_usd
FROM spend FULL JOIN carried USING (customer_id, month)
WHERE month <= (SELECT max(month) FROM spend)
GROUP BY 1
