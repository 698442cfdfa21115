transformed AS (
    SELECT DISTINCT * EXCLUDE (row_id, received_at, c_first_name, c_last_name, c_email_address),
           string_split(c_email_address, '@')[2] AS c_email_domain
    FROM customer_exports
)
