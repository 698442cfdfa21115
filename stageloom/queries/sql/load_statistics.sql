WITH marked AS (
    SELECT *, created_by = min(created_by) OVER (PARTITION BY c_customer_id) AS is_first FROM customer_history
)
SELECT created_by, count(*) AS n_rows, count(*) - count(c_customer_id) AS n_null_ids,
       count(*) FILTER (is_current = 'Y') AS n_still_current,
       count(DISTINCT c_customer_id) FILTER (is_first) AS n_new_ids,
       count(DISTINCT c_customer_id) FILTER (NOT is_first) AS n_changed_ids,
       (sum(n_new_ids) OVER (ORDER BY created_by))::BIGINT AS ids_so_far
FROM marked GROUP BY created_by
