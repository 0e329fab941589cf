SELECT DISTINCT * FROM inference_logs
