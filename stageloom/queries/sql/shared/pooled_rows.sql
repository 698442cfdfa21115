pooled AS (
    FROM (SELECT *, false AS is_batch FROM customer_history UNION ALL SELECT *, true FROM customer_batches)
    WHERE c_customer_id IS NOT NULL
)
