WITH scheduled AS (
    SELECT * FROM model_experiments
    WHERE model IS NOT NULL AND start_date IS NOT NULL AND duration_days > 0
)
SELECT this.experiment_id, this.model,
       count(other.model) AS model_overlaps,
       count(*) FILTER (other.metric = this.metric) AS same_metric_overlaps
FROM scheduled this
LEFT JOIN scheduled other
       ON other.model = this.model AND other.experiment_id <> this.experiment_id
      AND other.start_date - this.start_date < this.duration_days
      AND this.start_date - other.start_date < other.duration_days
GROUP BY 1, 2
