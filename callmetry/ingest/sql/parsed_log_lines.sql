WITH split AS (
    SELECT file_name, line_text,
           'log_id,timestamp,customer_id,model,use_case,input_tokens,output_tokens,'
               || 'total_tokens,latency_ms,cost_usd,error_type,csat_score,is_success' AS header,
           '-?[0-9]+' AS whole,
           '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?' AS number,
           '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]' AS moment,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM log_csv_lines
)
SELECT file_name,
       f[1] AS log_id,
       try_cast(f[2] AS TIMESTAMP) AS timestamp,
       try_cast(f[3] AS BIGINT) AS customer_id,
       f[4] AS model,
       f[5] AS use_case,
       try_cast(f[6] AS BIGINT) AS input_tokens,
       try_cast(f[7] AS BIGINT) AS output_tokens,
       try_cast(f[8] AS BIGINT) AS total_tokens,
       try_cast(f[9] AS DOUBLE) AS latency_ms,
       try_cast(f[10] AS DOUBLE) AS cost_usd,
       f[11] AS error_type,
       try_cast(f[12] AS BIGINT) AS csat_score,
       try_cast(f[13] AS BIGINT) AS is_success,
       CASE WHEN line_text IN ('', header) THEN 'skipped'
            WHEN len(raw) <> 13 OR array_to_string(raw, ',') <> line_text THEN 'bad_shape'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN (f[2] IS NULL OR regexp_full_match(f[2], moment) AND timestamp IS NOT NULL)
             AND (f[3] IS NULL OR regexp_full_match(f[3], whole) AND customer_id IS NOT NULL)
             AND (f[6] IS NULL OR regexp_full_match(f[6], whole) AND input_tokens IS NOT NULL)
             AND (f[7] IS NULL OR regexp_full_match(f[7], whole) AND output_tokens IS NOT NULL)
             AND (f[8] IS NULL OR regexp_full_match(f[8], whole) AND total_tokens IS NOT NULL)
             AND (f[9] IS NULL OR regexp_full_match(f[9], number) AND isfinite(latency_ms))
             AND (f[10] IS NULL OR regexp_full_match(f[10], number) AND isfinite(cost_usd))
             AND (f[12] IS NULL OR regexp_full_match(f[12], whole) AND csat_score IS NOT NULL)
             AND (f[13] IS NULL OR regexp_full_match(f[13], whole) AND is_success IS NOT NULL)
            THEN 'accepted'
            ELSE 'bad_value'
       END AS outcome
FROM split
