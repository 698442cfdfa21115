WITH
-- include: periods
,
address_periods AS (
    SELECT *, lead(etl_datetime) OVER (PARTITION BY ca_address_sk ORDER BY etl_datetime, row_id) AS valid_to
    FROM address_history
)
FROM (
    SELECT c.row_id AS customer_row_id, a.row_id AS address_row_id, c_customer_id, ca_address_sk,
           ca_city, ca_zip, ca_country, greatest(c.etl_datetime, a.etl_datetime) AS valid_from,
           least(c.valid_to, a.valid_to) AS valid_to
    FROM periods c JOIN address_periods a ON ca_address_sk = c_current_addr_sk
)
WHERE valid_to IS NULL OR valid_from < valid_to
