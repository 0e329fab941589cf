WITH breaches AS (
    SELECT timestamp IS NULL OR customer_id IS NULL OR model IS NULL OR use_case IS NULL
               AS missing_key,
           model IS NOT NULL AND model NOT IN (SELECT model FROM model_catalog) AS unknown_model,
           least(input_tokens, output_tokens, total_tokens, latency_ms, cost_usd) < 0
               AS negative_measure,
           total_tokens <> input_tokens::HUGEINT + output_tokens AS token_mismatch,
           csat_score NOT BETWEEN 1 AND 5 AS csat_range,
           is_success IS NULL OR is_success <> if(error_type IS NULL, 1, 0) AS flag_mismatch
    FROM inference_logs
), counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (missing_key) AS missing_key,
           count(*) FILTER (unknown_model) AS unknown_model,
           count(*) FILTER (negative_measure) AS negative_measure,
           count(*) FILTER (token_mismatch) AS token_mismatch,
           count(*) FILTER (csat_range) AS csat_range,
           count(*) FILTER (flag_mismatch) AS flag_mismatch,
           count(*) FILTER (missing_key OR unknown_model OR negative_measure OR token_mismatch
                            OR csat_range OR flag_mismatch) AS any_rule
    FROM breaches
)
SELECT rule, violations, checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
