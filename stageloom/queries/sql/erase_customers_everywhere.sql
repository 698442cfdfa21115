WITH due AS (
    SELECT c_customer_id AS id
    FROM customer_history ANTI JOIN web_orders USING (c_customer_id)
    WHERE regexp_full_match(c_customer_id, 'C[0-9]{12}')
    GROUP BY ALL
    HAVING NOT coalesce(bool_or(c_opt_in), false)
),
stored(store_name, source_name, place, searched) AS (
    SELECT 'customer_history', created_by, row_id, c_customer_id FROM customer_history
    UNION ALL SELECT 'customer_batches', created_by, row_id, c_customer_id FROM customer_batches
    UNION ALL SELECT 'customer_exports', file_stem, row_id, c_customer_id FROM customer_exports
    UNION ALL SELECT 'landing_lines', file_path, line_id, line_text FROM landing_lines
    UNION ALL SELECT 'staged_lines', file_name, line_id, record_text FROM staged_lines
)
SELECT store_name, source_name,
    count(DISTINCT place) FILTER (id IS NOT NULL) AS n_erased,
    count(DISTINCT id) AS n_ids,
    count(*) FILTER (id IS NULL) AS n_kept
FROM stored LEFT JOIN due ON contains(replace(searched, 'c', 'C'), id)
GROUP BY ALL
