WITH states AS (
    SELECT customer_id, NULL::TIMESTAMP AS changed_at, false AS removed, plan, monthly_budget_usd
    FROM customer_profiles
    UNION ALL
    SELECT customer_id, changed_at, is_deleted = 1, plan, monthly_budget_usd
    FROM (${deciding_profile_updates})
), boundaries AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY removed OR lag(removed, 1, true) OVER in_time
         OR plan IS DISTINCT FROM lag(plan) OVER in_time
         OR monthly_budget_usd IS DISTINCT FROM lag(monthly_budget_usd) OVER in_time
), periods AS (
    SELECT *,
           lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
               AS valid_to
    FROM boundaries
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INT AS version,
       plan, monthly_budget_usd, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE NOT removed
