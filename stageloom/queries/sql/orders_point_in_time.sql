WITH
-- include: orders_with_versions
SELECT * EXCLUDE (created_by),
       CASE WHEN c_customer_id IS NULL OR ordered_at IS NULL THEN 'incomplete'
            WHEN c_customer_id NOT IN (SELECT c_customer_id FROM periods) THEN 'unknown'
            WHEN version_row_id IS NULL THEN 'too_early' ELSE 'matched' END AS match_status
FROM orders_with_versions
