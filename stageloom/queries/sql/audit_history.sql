WITH
-- include: periods
,
versions AS (SELECT *, count(*) OVER (PARTITION BY c_customer_id, created_by) AS n_of_source FROM periods),
counts AS (
    SELECT c_customer_id,
           IF(bool_or(is_current = 'Y'), 0, count(*)) AS no_current,
           IF(count(*) FILTER (is_current = 'Y') > 1, count(*) FILTER (is_current = 'Y'), 0) AS many_current,
           count(*) FILTER (is_current <> IF(deactivated_date IS NULL, 'Y', 'N')) AS flag_mismatch,
           count(*) FILTER (n_of_source > 1) AS same_source,
           count(*) FILTER (deactivated_date < etl_datetime) AS closed_early,
           count(*) FILTER (deactivated_date > valid_to + INTERVAL 24 HOUR) AS closed_late
    FROM versions GROUP BY ALL
)
FROM counts UNPIVOT (n_versions FOR problem IN (COLUMNS(* EXCLUDE c_customer_id))) WHERE n_versions > 0
UNION ALL
SELECT NULL, 'null_id', count(*) FROM customer_history WHERE c_customer_id IS NULL HAVING count(*) > 0
