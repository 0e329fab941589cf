SELECT date_trunc('month', timestamp)::DATE AS month,
       coalesce(CASE WHEN update_id IS NULL THEN profiles.plan
                     WHEN is_deleted <> 1 THEN updates.plan END, 'unknown') AS plan,
       count(*) AS calls,
       count(DISTINCT calls.customer_id) AS customers,
       coalesce(round(sum(cost_usd), 6), 0) AS spend_usd
FROM (${distinct_calls}) calls
ASOF LEFT JOIN (${deciding_profile_updates}) updates
     ON calls.customer_id = updates.customer_id AND timestamp >= changed_at
LEFT JOIN customer_profiles profiles ON calls.customer_id = profiles.customer_id
WHERE timestamp IS NOT NULL
GROUP BY 1, 2
