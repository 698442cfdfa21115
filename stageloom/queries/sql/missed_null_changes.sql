WITH pairs AS (
    SELECT s.row_id AS batch_row_id, t.row_id AS history_row_id, s.c_customer_id
    FROM customer_batches s JOIN customer_history t ON t.c_customer_id = s.c_customer_id
    WHERE t.deactivated_date IS NULL AND t.created_by <= s.created_by AND
          -- include: known_values_differ
          IS NOT TRUE
),
new_cells AS (
    FROM (SELECT row_id, COLUMNS('^c_')::VARCHAR FROM customer_batches)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^c_')))
),
old_cells AS (
    FROM (SELECT row_id, COLUMNS('^c_')::VARCHAR FROM customer_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^c_')))
)
SELECT batch_row_id, history_row_id, n.column_name, c_customer_id,
       IF(o.value IS NULL, 'filled', 'cleared') AS direction, coalesce(o.value, n.value) AS known_value
FROM pairs
JOIN new_cells n ON n.row_id = batch_row_id
JOIN old_cells o ON o.row_id = history_row_id AND o.column_name = n.column_name
WHERE (o.value IS NULL) <> (n.value IS NULL)
