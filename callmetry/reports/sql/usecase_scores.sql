SELECT use_case,
       CASE WHEN count(avg_csat) = count(*)
            THEN round(sum(avg_csat * calls), 6) / sum(calls) END AS weighted_csat
FROM (${usecase_performance})
GROUP BY 1
