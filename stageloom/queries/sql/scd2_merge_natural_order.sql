WITH ranks AS (
    SELECT created_by, row_number() OVER (ORDER BY padded, created_by) AS rank
    FROM (
        SELECT created_by, array_to_string(
                   [IF(piece SIMILAR TO '[0-9]{1,19}', lpad(piece, 20, '0'), piece)
                    FOR piece IN regexp_extract_all(created_by, '[0-9]+|[^0-9]+')], '') AS padded
        FROM (SELECT created_by FROM customer_history UNION SELECT created_by FROM customer_batches)
    )
),
-- include: guarded_loads
