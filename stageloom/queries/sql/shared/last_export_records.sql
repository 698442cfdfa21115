-- include: staged_exports
,
records AS (
    SELECT * EXCLUDE (row_id, received_at) FROM staged
    WHERE c_customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_customer_id, created_by ORDER BY row_id DESC) = 1
)
