-- The history after each of `loads`, starting from `start`: two inserts and an update per load.
states AS (
    SELECT 0::BIGINT AS n_loaded, * EXCLUDE (row_id) FROM start
    UNION ALL (
        WITH next_load AS (FROM loads WHERE load_no = (SELECT max(n_loaded) + 1 FROM states)),
        batch AS (SELECT * EXCLUDE (row_id) FROM customer_batches SEMI JOIN next_load USING (created_by)),
        with_new AS (
            SELECT * EXCLUDE (n_loaded) FROM states
            UNION ALL FROM batch ANTI JOIN states USING (c_customer_id)
        ),
        with_changed AS (
            FROM with_new
            UNION ALL
            SELECT s.* FROM batch s JOIN with_new t USING (c_customer_id)
            WHERE t.deactivated_date IS NULL AND t.created_by <= s.created_by AND
                  -- include: known_values_differ
        ),
        outranked AS (
            SELECT DISTINCT c_customer_id, created_by, true AS is_hit FROM with_changed
            QUALIFY row_number() OVER (PARTITION BY c_customer_id, is_current ORDER BY created_by DESC) > 1
        )
        SELECT l.load_no, v.* REPLACE (
                   IF(is_hit, 'N', is_current) AS is_current,
                   IF(is_hit, l.load_time, deactivated_date) AS deactivated_date)
        FROM next_load l, with_changed v
        LEFT JOIN outranked o ON o.c_customer_id = v.c_customer_id AND o.created_by = v.created_by
    )
)
SELECT * EXCLUDE (n_loaded) FROM states WHERE n_loaded = (SELECT count(*) FROM loads)
