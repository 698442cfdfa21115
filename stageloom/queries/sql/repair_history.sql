SELECT * REPLACE (
           IF(lead(row_id) OVER by_time IS NULL, 'Y', 'N') AS is_current,
           lead(etl_datetime) OVER by_time AS deactivated_date)
FROM (
    FROM customer_history WHERE c_customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_customer_id, created_by ORDER BY row_id DESC) = 1
)
WINDOW by_time AS (PARTITION BY c_customer_id ORDER BY etl_datetime, row_id)
