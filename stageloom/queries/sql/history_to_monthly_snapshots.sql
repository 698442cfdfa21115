SELECT snapshot_month, COLUMNS('^c_'), created_by
FROM (SELECT DISTINCT date_trunc('month', timezone('UTC', etl_datetime))::DATE AS snapshot_month FROM customer_history)
JOIN customer_history ON timezone('UTC', etl_datetime) < snapshot_month + INTERVAL 1 MONTH
WHERE c_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_month, c_customer_id ORDER BY etl_datetime DESC, row_id DESC) = 1
