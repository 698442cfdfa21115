WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY c_customer_id, is_current ORDER BY created_by DESC) AS n
    FROM customer_history
),
marked AS (
    SELECT *, c_customer_id IS NOT NULL AND max(n) OVER (PARTITION BY c_customer_id, created_by) > 1 AS was_hit
    FROM numbered
)
SELECT row_id, c_customer_id, created_by, IF(was_hit, 'N', is_current) AS is_current,
       IF(was_hit, TIMESTAMPTZ '2025-01-01 00:00:00+00', deactivated_date) AS deactivated_date, was_hit
FROM marked
