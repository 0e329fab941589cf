SELECT log_id, model,
       input_tokens + output_tokens AS total_tokens,
       (error_type IS NULL)::BIGINT AS is_success,
       round_even(cost_per_1k * (input_tokens + output_tokens) / 1000 * 1e6, 0) / 1e6 AS cost_usd,
       calls.cost_usd AS logged_cost_usd
FROM (${distinct_calls}) calls LEFT JOIN model_catalog USING (model)
