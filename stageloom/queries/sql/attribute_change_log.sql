WITH cells AS (
    FROM (SELECT row_id, c_customer_id AS id, etl_datetime, COLUMNS('^c_')::VARCHAR FROM customer_history)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS('^c_')))
    WHERE id IS NOT NULL
),
changes AS (
    SELECT *, lag(new_value) OVER by_time AS old_value FROM cells
    WINDOW by_time AS (PARTITION BY id, column_name ORDER BY etl_datetime, row_id)
    QUALIFY row_number() OVER by_time > 1 AND old_value IS DISTINCT FROM new_value
)
SELECT row_id, column_name, id AS c_customer_id, etl_datetime AS changed_at, old_value, new_value,
       row_number() OVER by_time > 1 AND lag(old_value) OVER by_time IS NOT DISTINCT FROM new_value AS is_revert
FROM changes
WINDOW by_time AS (PARTITION BY id, column_name ORDER BY etl_datetime, row_id)
