start AS (FROM customer_history),
loads AS (
    SELECT created_by, row_number() OVER (ORDER BY created_by) AS load_no, max(etl_datetime) AS load_time
    FROM customer_batches GROUP BY created_by
),
-- include: classic_loads
