WITH remaining AS (
    SELECT *, row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, row_id DESC) = 1
              AND c_customer_id IN (
                  SELECT c_customer_id FROM customer_history WHERE created_by > 'customer_20240526') AS reopens
    FROM customer_history WHERE created_by <= 'customer_20240526'
)
SELECT * EXCLUDE (reopens) REPLACE (
           IF(reopens, 'Y', is_current) AS is_current,
           IF(reopens, NULL, deactivated_date) AS deactivated_date)
FROM remaining
