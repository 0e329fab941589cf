SELECT profiles.*,
       coalesce(total_calls, 0) AS total_calls,
       coalesce(total_tokens, 0) AS total_tokens,
       round_even(coalesce(total_spend_usd, 0) * 1e2, 0) / 1e2 AS total_spend_usd,
       avg_csat, error_rate, favourite_model, top_use_case
FROM customer_profiles profiles LEFT JOIN (${usage_by_customer}) USING (customer_id)
