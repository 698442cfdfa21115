FROM customer_history
WHERE c_customer_id IS NULL OR c_customer_id IN (SELECT c_customer_id FROM customer_exports)
