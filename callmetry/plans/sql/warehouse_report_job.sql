WITH customers AS (${customer_usage}),
stricter AS (
    SELECT coalesce(avg_csat, 3.5) AS baseline,
           round_even(least(baseline + if(avg_csat < 3, 4e-1, 1e-1)
                                     + if(error_rate > 5, 3e-1, 5e-2), 5) * 1e3, 0) / 1e3 AS improved
    FROM customers
)
SELECT report, 'default' AS parameters, row_key, value FROM (${trend_analysis_job})
UNION ALL
SELECT 'top_customers_by_spend', 'n=100', customer_id::VARCHAR, total_spend_usd FROM customers
QUALIFY row_number() OVER (ORDER BY total_spend_usd DESC, customer_id) <= 100
UNION ALL
SELECT 'csat_whatif_summary', 'low_csat=3', 'all',
       (avg(improved) - avg(baseline)) / nullif(avg(baseline), 0) * 100
FROM stricter
