SELECT * FROM (${distinct_calls}) WHERE log_id NOT IN (SELECT log_id FROM log_revisions)
UNION ALL
SELECT * EXCLUDE (revision_id, received_at, is_deleted) FROM log_revisions
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY revision_id DESC) = 1 AND is_deleted <> 1
