current_versions AS (
    SELECT * FROM customer_history
    WHERE c_customer_id IS NOT NULL AND is_current = 'Y'
    QUALIFY row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, row_id DESC) = 1
)
