SELECT * FROM customer_profiles WHERE customer_id NOT IN (SELECT customer_id FROM profile_updates)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_deleted) FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND is_deleted <> 1
