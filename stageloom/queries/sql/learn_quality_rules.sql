WITH pooled AS (
    SELECT NULL AS created_by, * EXCLUDE (created_by) FROM customer_history
    UNION ALL BY NAME FROM customer_batches
),
-- The history's own cells are those without a batch.
cells AS (
    SELECT *, IF(column_name IN ('c_acctbal', 'c_birth_year'), try_cast(value AS BIGINT), NULL) AS number
    FROM (SELECT created_by, COLUMNS('^c_')::VARCHAR FROM pooled)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        c_acctbal, c_birth_year, c_salutation, c_preferred_cust_flag, c_mktsegment))
),
learned AS (
    SELECT column_name, count(value) AS n, list_sort(list(number) FILTER (number IS NOT NULL)) AS numbers,
           numbers[(n + 99) // 100] AS low, numbers[(99 * n + 99) // 100] AS high
    FROM cells WHERE created_by IS NULL GROUP BY column_name
),
held AS (SELECT column_name, value, count(*) AS n_holders FROM cells WHERE created_by IS NULL GROUP BY ALL),
counts AS (
    SELECT created_by, column_name, count(value) AS n_values,
           count(value) FILTER (
               IF(number IS NULL, 100 * n_holders >= n, number BETWEEN low AND high) IS NOT TRUE) AS n_unusual
    FROM cells
    LEFT JOIN (SELECT * EXCLUDE (numbers) FROM learned) USING (column_name)
    LEFT JOIN held USING (column_name, value)
    GROUP BY ALL
)
SELECT b.*, coalesce(h.n_unusual / nullif(h.n_values, 0), 0) AS expected_rate,
       b.n_unusual * greatest(h.n_values, 1) > 2 * coalesce(h.n_unusual, 0) * b.n_values AS alarm
FROM counts b LEFT JOIN (FROM counts WHERE created_by IS NULL) h USING (column_name)
WHERE b.created_by IS NOT NULL
