WITH RECURSIVE
loads AS (
    SELECT created_by, row_number() OVER (ORDER BY created_by) AS load_no,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS load_time
    FROM customer_batches
    ANTI JOIN (FROM load_ledger WHERE target_name = 'customer' AND load_status = 'done') USING (created_by)
    GROUP BY created_by
),
start AS (FROM customer_history ANTI JOIN loads USING (created_by)),
-- include: classic_loads
