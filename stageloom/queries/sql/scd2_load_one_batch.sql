WITH RECURSIVE
start AS (FROM customer_history),
loads AS (
    SELECT max(created_by) AS created_by, 1 AS load_no, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS load_time
    FROM customer_batches HAVING count(*) > 0
),
-- include: classic_loads
