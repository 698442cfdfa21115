WITH
-- include: staged_exports
SELECT COLUMNS('^c_'), created_by, count(*) OVER customer AS n_records,
       min(received_at) OVER customer AS first_seen_at, max(received_at) OVER customer AS last_seen_at
FROM staged
WHERE c_customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY c_customer_id)
QUALIFY row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, row_id DESC) = 1
