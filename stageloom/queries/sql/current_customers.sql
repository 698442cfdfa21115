WITH
-- include: current_versions
SELECT COLUMNS('^c_'), etl_datetime, created_by, n_current, n_versions
FROM current_versions
JOIN (
    SELECT c_customer_id, count(*) FILTER (is_current = 'Y') AS n_current, count(*) AS n_versions
    FROM customer_history GROUP BY ALL
) USING (c_customer_id)
