WITH split AS (
    SELECT file_name, line_text,
           'experiment_id,model,variant,start_date,duration_days,'
               || 'metric,baseline_value,treatment_value,p_value,significant' AS header,
           '-?[0-9]+' AS whole,
           '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?' AS number,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS day,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM experiment_csv_lines
)
SELECT file_name,
       f[1] AS experiment_id,
       f[2] AS model,
       f[3] AS variant,
       try_cast(f[4] AS DATE) AS start_date,
       try_cast(f[5] AS BIGINT) AS duration_days,
       f[6] AS metric,
       try_cast(f[7] AS DOUBLE) AS baseline_value,
       try_cast(f[8] AS DOUBLE) AS treatment_value,
       try_cast(f[9] AS DOUBLE) AS p_value,
       try_cast(f[10] AS BIGINT) AS significant,
       CASE WHEN line_text IN ('', header) THEN 'skipped'
            WHEN len(raw) <> 10 OR array_to_string(raw, ',') <> line_text THEN 'bad_shape'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN (f[4] IS NULL OR regexp_full_match(f[4], day) AND start_date IS NOT NULL)
             AND (f[5] IS NULL OR regexp_full_match(f[5], whole) AND duration_days IS NOT NULL)
             AND (f[7] IS NULL OR regexp_full_match(f[7], number) AND isfinite(baseline_value))
             AND (f[8] IS NULL OR regexp_full_match(f[8], number) AND isfinite(treatment_value))
             AND (f[9] IS NULL OR regexp_full_match(f[9], number) AND isfinite(p_value))
             AND (f[10] IS NULL OR regexp_full_match(f[10], whole) AND significant IS NOT NULL)
            THEN 'accepted'
            ELSE 'bad_value'
       END AS outcome
FROM split
