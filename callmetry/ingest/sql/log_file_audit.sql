SELECT file_name,
       count(*) AS total_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'missing_id') AS missing_id,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       min(timestamp) FILTER (outcome = 'accepted') AS first_call,
       max(timestamp) FILTER (outcome = 'accepted') AS last_call
FROM (${parsed_log_lines})
GROUP BY 1
