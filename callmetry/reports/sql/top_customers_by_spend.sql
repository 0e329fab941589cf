SELECT customer_id, company, industry, plan, total_calls, total_spend_usd, avg_csat,
       favourite_model,
       row_number() OVER (ORDER BY total_spend_usd DESC, customer_id)::INT AS position
FROM (${customer_usage})
QUALIFY position <= 20
