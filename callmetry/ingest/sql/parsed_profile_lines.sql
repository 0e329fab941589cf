WITH split AS (
    SELECT file_name, line_text,
           'customer_id,company,industry,plan,'
               || 'signup_date,region,monthly_budget_usd,is_churned' AS header,
           '-?[0-9]+' AS whole,
           '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?' AS number,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS day,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM profile_csv_lines
)
SELECT file_name,
       try_cast(f[1] AS BIGINT) AS customer_id,
       f[2] AS company,
       f[3] AS industry,
       f[4] AS plan,
       try_cast(f[5] AS DATE) AS signup_date,
       f[6] AS region,
       try_cast(f[7] AS DOUBLE) AS monthly_budget_usd,
       try_cast(f[8] AS BIGINT) AS is_churned,
       CASE WHEN line_text IN ('', header) THEN 'skipped'
            WHEN len(raw) <> 8 OR array_to_string(raw, ',') <> line_text THEN 'bad_shape'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN (f[1] IS NULL OR regexp_full_match(f[1], whole) AND customer_id IS NOT NULL)
             AND (f[5] IS NULL OR regexp_full_match(f[5], day) AND signup_date IS NOT NULL)
             AND (f[7] IS NULL OR regexp_full_match(f[7], number) AND isfinite(monthly_budget_usd))
             AND (f[8] IS NULL OR regexp_full_match(f[8], whole) AND is_churned IS NOT NULL)
            THEN 'accepted'
            ELSE 'bad_value'
       END AS outcome
FROM split
