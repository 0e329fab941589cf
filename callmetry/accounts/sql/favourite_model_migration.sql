WITH favourites AS (
    SELECT customer_id, date_trunc('month', timestamp)::DATE AS month, model
    FROM inference_logs
    WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL AND model IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, month ORDER BY count(*) DESC, min(log_id)) = 1
), moves AS (
    SELECT later.month, earlier.model AS from_model, later.model AS to_model, count(*) AS customers
    FROM favourites earlier
    JOIN favourites later
      ON later.customer_id = earlier.customer_id AND later.month = earlier.month + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
)
SELECT *, customers / sum(customers) OVER (PARTITION BY month, from_model) * 100 AS share_pct
FROM moves
