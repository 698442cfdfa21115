WITH domains AS (
    SELECT *, translate(trim(c_email_domain, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS to_domain
    FROM customer_history WHERE c_customer_id IS NOT NULL AND to_domain <> ''
),
moves AS (
    SELECT *, lag(to_domain) OVER (PARTITION BY c_customer_id ORDER BY etl_datetime, row_id) AS from_domain
    FROM domains QUALIFY from_domain <> to_domain
)
SELECT from_domain, to_domain, count(*) AS n_moves, count(DISTINCT c_customer_id) AS n_customers,
       n_moves / sum(n_moves) OVER (PARTITION BY from_domain) AS share
FROM moves GROUP BY from_domain, to_domain
