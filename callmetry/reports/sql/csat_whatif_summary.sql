SELECT count(*) AS customers,
       round(sum(baseline_csat), 6) / count(*) AS overall_baseline,
       round(sum(improved_csat), 6) / count(*) AS overall_improved,
       (overall_improved - overall_baseline) / nullif(overall_baseline, 0) * 100 AS overall_lift,
       round(sum(least(greatest(baseline_csat, 1), 5)), 6) / count(*) AS clipped_baseline,
       round(sum(least(greatest(improved_csat, 1), 5)), 6) / count(*) AS clipped_improved,
       (clipped_improved - clipped_baseline) / clipped_baseline * 100 AS clipped_lift
FROM (${csat_whatif})
