SELECT model,
       coalesce(max(rate) FILTER (month = 1), 0) AS month_1,
       coalesce(max(rate) FILTER (month = 2), 0) AS month_2,
       coalesce(max(rate) FILTER (month = 3), 0) AS month_3,
       coalesce(max(rate) FILTER (month = 4), 0) AS month_4,
       coalesce(max(rate) FILTER (month = 5), 0) AS month_5,
       coalesce(max(rate) FILTER (month = 6), 0) AS month_6,
       coalesce(max(rate) FILTER (month = 7), 0) AS month_7,
       coalesce(max(rate) FILTER (month = 8), 0) AS month_8,
       coalesce(max(rate) FILTER (month = 9), 0) AS month_9,
       coalesce(max(rate) FILTER (month = 10), 0) AS month_10,
       coalesce(max(rate) FILTER (month = 11), 0) AS month_11,
       coalesce(max(rate) FILTER (month = 12), 0) AS month_12
FROM (${monthly_error_rates})
GROUP BY 1
