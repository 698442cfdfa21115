WITH
-- include: pooled_rows
SELECT snapshot_name, COLUMNS('^c_'), created_by
FROM (SELECT DISTINCT created_by AS snapshot_name FROM customer_batches) JOIN pooled ON created_by <= snapshot_name
QUALIFY row_number() OVER (
    PARTITION BY snapshot_name, c_customer_id ORDER BY created_by DESC, is_batch DESC, row_id DESC) = 1
