WITH ranks AS (
    SELECT created_by, created_by AS rank
    FROM (SELECT created_by FROM customer_history UNION SELECT created_by FROM customer_batches)
),
-- include: guarded_loads
