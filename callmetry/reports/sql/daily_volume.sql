SELECT timestamp::DATE AS date, count(*) AS total_calls
FROM inference_logs
WHERE timestamp IS NOT NULL AND model IS NOT NULL
GROUP BY 1
