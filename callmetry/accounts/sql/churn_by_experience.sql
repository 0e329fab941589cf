SELECT coalesce(plan, 'unknown') AS plan,
       CASE WHEN avg_csat < 3.5 THEN 'low' WHEN avg_csat >= 3.5 THEN 'good' ELSE 'none' END
           AS csat_band,
       CASE WHEN error_rate > 5 THEN 'high' WHEN error_rate <= 5 THEN 'normal' ELSE 'none' END
           AS error_band,
       count(*) AS customers,
       count(*) FILTER (is_churned = 1) AS churned,
       churned / customers * 100 AS churn_pct
FROM (${customer_usage})
WHERE is_churned IN (0, 1)
GROUP BY 1, 2, 3
