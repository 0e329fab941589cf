WITH fates AS (
    SELECT 'fact_daily_model_metrics' AS table_name, cost_usd,
           if(timestamp IS NULL OR model IS NULL, 'missing_key', 'loaded') AS fate
    FROM inference_logs
    UNION ALL
    SELECT 'dim_customer_usage', cost_usd,
           CASE WHEN customer_id IS NULL THEN 'missing_key'
                WHEN customer_id IN (SELECT customer_id FROM customer_profiles) THEN 'loaded'
                ELSE 'no_profile' END
    FROM inference_logs
    UNION ALL
    SELECT 'fact_usecase_performance', cost_usd,
           if(use_case IS NULL OR model IS NULL, 'missing_key', 'loaded')
    FROM inference_logs
), tables(table_name) AS (
    VALUES ('fact_daily_model_metrics'), ('dim_customer_usage'), ('fact_usecase_performance')
)
SELECT table_name,
       count(fate) AS raw_calls,
       count(*) FILTER (fate = 'loaded') AS loaded_calls,
       count(*) FILTER (fate = 'missing_key') AS missing_key_calls,
       count(*) FILTER (fate = 'no_profile') AS no_profile_calls,
       coalesce(round(sum(cost_usd) FILTER (fate <> 'loaded'), 6), 0) AS dropped_cost_usd
FROM tables LEFT JOIN fates USING (table_name)
GROUP BY 1
