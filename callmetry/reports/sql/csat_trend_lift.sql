SELECT min(month) AS first_month, max(month) AS last_month,
       first(weighted_csat ORDER BY month) AS first_csat,
       last(weighted_csat ORDER BY month) AS last_csat,
       (last_csat - first_csat) / nullif(first_csat, 0) * 100 AS lift_pct
FROM (${csat_trend})
