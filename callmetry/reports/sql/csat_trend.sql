SELECT strftime(date, '%Y-%m') AS month,
       CASE WHEN count(avg_csat) = count(*)
            THEN round(sum(avg_csat * total_calls), 6) / sum(total_calls) END AS weighted_csat
FROM (${daily_model_metrics})
GROUP BY 1
