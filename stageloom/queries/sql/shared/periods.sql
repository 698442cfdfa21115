-- Each version with the time at which the next one of its customer begins.
periods AS (
    SELECT *, lead(etl_datetime) OVER (PARTITION BY c_customer_id ORDER BY etl_datetime, row_id) AS valid_to
    FROM customer_history
    WHERE c_customer_id IS NOT NULL
)
