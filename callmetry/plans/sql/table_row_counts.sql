SELECT 'inference_logs' AS table_name, count(*) AS row_count FROM inference_logs
UNION ALL
SELECT 'fact_daily_model_metrics', count(*) FROM (${daily_model_metrics})
UNION ALL
SELECT 'dim_customer_usage', count(*) FROM customer_profiles
UNION ALL
SELECT 'fact_usecase_performance', count(*) FROM (${usecase_performance})
