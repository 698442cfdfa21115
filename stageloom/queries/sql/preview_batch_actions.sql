WITH counted AS (
    SELECT s.row_id, s.created_by, s.c_customer_id, count(t.row_id) AS n_versions,
           count(t.row_id) FILTER (t.deactivated_date IS NULL) AS n_open,
           count(*) FILTER (t.deactivated_date IS NULL AND t.created_by <= s.created_by) AS n_eligible,
           count(*) FILTER (t.deactivated_date IS NULL AND t.created_by <= s.created_by AND
               -- include: known_values_differ
           ) AS n_differing
    FROM customer_batches s LEFT JOIN customer_history t ON t.c_customer_id = s.c_customer_id
    GROUP BY ALL
)
SELECT row_id, created_by, c_customer_id,
       CASE WHEN c_customer_id IS NULL THEN 'null_id' WHEN n_versions = 0 THEN 'new'
            WHEN n_open = 0 THEN 'no_open_version' WHEN n_eligible = 0 THEN 'stale'
            WHEN n_differing > 0 THEN 'changed' ELSE 'unchanged' END AS action,
       n_differing
FROM counted
