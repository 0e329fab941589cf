WITH options AS (
    SELECT use_case, model, avg_csat, avg_latency_ms, avg_cost_usd
    FROM (${usecase_performance})
    WHERE model IN (SELECT model FROM model_catalog)
      AND avg_csat + avg_latency_ms + avg_cost_usd IS NOT NULL
)
SELECT this.*, count(rival.model) AS beaten_by, count(rival.model) = 0 AS on_frontier
FROM options this
LEFT JOIN options rival
       ON rival.use_case = this.use_case
      AND rival.avg_csat >= this.avg_csat
      AND rival.avg_latency_ms <= this.avg_latency_ms
      AND rival.avg_cost_usd <= this.avg_cost_usd
      AND (rival.avg_csat > this.avg_csat OR rival.avg_latency_ms < this.avg_latency_ms
           OR rival.avg_cost_usd < this.avg_cost_usd)
GROUP BY ALL
