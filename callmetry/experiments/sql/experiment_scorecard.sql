WITH adjusted AS (
    SELECT experiment_id, metric, p_value,
           p_value * count(*) OVER (PARTITION BY metric)
               / row_number() OVER (PARTITION BY metric ORDER BY p_value) AS scaled
    FROM model_experiments WHERE p_value BETWEEN 0 AND 1
), q_values AS (
    SELECT experiment_id, min(scaled) OVER (PARTITION BY metric ORDER BY p_value DESC) AS q_value
    FROM adjusted
)
SELECT experiment_id, metric,
       (treatment_value - baseline_value) / nullif(baseline_value, 0) * 100 AS lift_pct,
       CASE WHEN metric = 'csat' THEN treatment_value > baseline_value
            WHEN metric IN ('latency', 'cost', 'error_rate') THEN treatment_value < baseline_value
       END AS improved,
       q_value,
       if(q_value IS NULL, NULL, (significant = 1) = (p_value < 5e-2)) AS flag_agrees
FROM model_experiments LEFT JOIN q_values USING (experiment_id)
