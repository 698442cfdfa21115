WITH
-- include: current_versions
SELECT COLUMNS('^c_'), etl_datetime, created_by
FROM (SELECT *, false AS is_batch FROM current_versions UNION ALL SELECT *, true FROM customer_batches)
WHERE c_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, is_batch DESC, row_id DESC) = 1
