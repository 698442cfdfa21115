WITH
-- include: transformed_exports
,
raw AS (SELECT * EXCLUDE (row_id, received_at) FROM customer_exports),
counts AS (
    SELECT file_stem, 'raw' AS stage, count(*) AS n_rows, count(*) - count(c_customer_id) AS check_column_null,
           count(*) - count(DISTINCT raw) AS check_duplicate
    FROM raw GROUP BY file_stem
    UNION ALL
    SELECT file_stem, 'transformed', count(*), count(*) - count(c_customer_id), count(*) - count(DISTINCT transformed)
    FROM transformed GROUP BY file_stem
)
SELECT file_stem, stage, check_name, n_rows, n_bad, n_bad = 0 AS passed
FROM counts UNPIVOT (n_bad FOR check_name IN (check_column_null, check_duplicate))
