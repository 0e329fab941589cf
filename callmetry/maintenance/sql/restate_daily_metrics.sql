WITH revised AS (${merge_log_revisions}),
touched AS (
    SELECT timestamp::DATE AS day
    FROM (SELECT * FROM inference_logs UNION ALL SELECT * FROM revised)
    WHERE timestamp IS NOT NULL AND log_id IN (SELECT log_id FROM log_revisions)
)
SELECT *, date IN (SELECT day FROM touched) AS restated
FROM (WITH inference_logs AS (SELECT * FROM revised) SELECT * FROM (${daily_model_metrics}))
