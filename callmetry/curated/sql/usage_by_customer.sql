WITH totals AS (
    SELECT customer_id,
           count(*) AS total_calls,
           coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
           round_even(coalesce(round(sum(cost_usd), 6), 0) * 1e3, 0) / 1e3 AS total_spend_usd,
           round_even(sum(csat_score) / count(csat_score) * 1e3, 0) / 1e3 AS avg_csat,
           round_even((1 - sum(is_success) / count(is_success)) * 100 * 1e3, 0) / 1e3 AS error_rate
    FROM inference_logs WHERE customer_id IS NOT NULL GROUP BY 1
), models AS (
    SELECT customer_id, model AS favourite_model
    FROM inference_logs WHERE model IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, min(log_id)) = 1
), use_cases AS (
    SELECT customer_id, use_case AS top_use_case
    FROM inference_logs WHERE use_case IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, min(log_id)) = 1
)
SELECT customer_id, customer_id IN (SELECT customer_id FROM customer_profiles) AS has_profile,
       * EXCLUDE (customer_id)
FROM totals LEFT JOIN models USING (customer_id) LEFT JOIN use_cases USING (customer_id)
