WITH entries AS (SELECT DISTINCT * FROM load_ledger WHERE target_name = 'customer'),
batches AS (SELECT created_by, count(*) AS n_rows, max(etl_datetime) AS staged_at FROM customer_batches GROUP BY ALL)
SELECT created_by, row_number() OVER (ORDER BY created_by) AS load_order, n_rows, staged_at,
       (SELECT count(*) FROM entries e WHERE e.created_by = b.created_by AND load_status = 'started') AS n_attempts,
       (SELECT load_status FROM entries e WHERE e.created_by = b.created_by
        ORDER BY logged_at DESC, load_status LIMIT 1) AS last_status,
       EXISTS (FROM batches o WHERE o.created_by > b.created_by AND o.staged_at < b.staged_at) AS out_of_order
FROM batches b
WHERE created_by NOT IN (SELECT created_by FROM entries WHERE load_status = 'done')
