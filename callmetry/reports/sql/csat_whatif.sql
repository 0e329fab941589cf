SELECT *,
       coalesce(avg_csat, 3.5) AS baseline_csat,
       round_even(least(baseline_csat + if(avg_csat < 3.5, 4e-1, 1e-1)
                                      + if(error_rate > 5, 3e-1, 5e-2), 5) * 1e3, 0) / 1e3
           AS improved_csat,
       round_even((improved_csat - baseline_csat) / nullif(baseline_csat, 0) * 100 * 1e2, 0) / 1e2
           AS csat_lift_pct
FROM (${customer_usage})
