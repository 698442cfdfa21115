WITH repeated AS (
    SELECT created_by, c_customer_id, count(*) AS n_rows, count(DISTINCT
               -- include: attributes
           ) AS n_variants
    FROM customer_batches WHERE c_customer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
varying AS (
    SELECT created_by, id AS c_customer_id, column_name
    FROM (SELECT created_by, c_customer_id AS id, COLUMNS('^c_')::VARCHAR FROM customer_batches)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^c_')))
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT created_by, c_customer_id, n_rows, n_variants,
       coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS differing_columns,
       coalesce(c_customer_id IN (SELECT c_customer_id FROM customer_history), false) AS in_history
FROM repeated LEFT JOIN varying USING (created_by, c_customer_id)
GROUP BY created_by, c_customer_id, n_rows, n_variants
