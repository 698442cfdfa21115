-- The history after all batches, which count in the order of the sort keys in `ranks`.
latest AS (
    SELECT c_customer_id, rank, is_current = 'Y' AS is_open,
           -- include: attributes
           AS attributes
    FROM customer_history JOIN ranks USING (created_by)
    QUALIFY row_number() OVER (PARTITION BY c_customer_id ORDER BY rank DESC, row_id DESC) = 1
),
candidates AS (
    SELECT *,
           -- include: attributes
           AS attributes
    FROM customer_batches JOIN ranks USING (created_by)
    WHERE c_customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_customer_id, created_by ORDER BY row_id DESC) = 1
),
appended AS (
    SELECT c.* FROM candidates c LEFT JOIN latest l USING (c_customer_id)
    WHERE l.rank IS NULL OR c.rank > l.rank
    QUALIFY c.attributes IS DISTINCT FROM coalesce(
        lag(c.attributes) OVER (PARTITION BY c.c_customer_id ORDER BY c.rank),
        IF(l.is_open, l.attributes, NULL))
),
closings AS (SELECT c_customer_id, arg_min(etl_datetime, rank) AS closed_at FROM appended GROUP BY ALL)
SELECT h.* EXCLUDE (row_id) REPLACE (
           IF(is_current = 'Y' AND closed_at IS NOT NULL, 'N', is_current) AS is_current,
           IF(is_current = 'Y' AND closed_at IS NOT NULL, closed_at, deactivated_date) AS deactivated_date)
FROM customer_history h LEFT JOIN closings c ON c.c_customer_id = h.c_customer_id
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, rank, attributes) REPLACE (
           IF(lead(rank) OVER by_rank IS NULL, 'Y', 'N') AS is_current,
           lead(etl_datetime) OVER by_rank AS deactivated_date)
FROM appended
WINDOW by_rank AS (PARTITION BY c_customer_id ORDER BY rank)
