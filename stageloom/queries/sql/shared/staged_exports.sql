-- The export records without personal data, in the target's types. The cast rounds half to even.
staged AS (
    SELECT row_id, file_stem AS created_by, received_at,
           nullif(c_customer_id, '') AS c_customer_id, c_customer_sk, c_current_addr_sk,
           nullif(c_salutation, '') AS c_salutation,
           nullif(c_preferred_cust_flag, '') AS c_preferred_cust_flag, c_birth_year,
           nullif(c_birth_country, '') AS c_birth_country,
           nullif(c_mktsegment, '') AS c_mktsegment,
           try_cast(c_acctbal AS BIGINT) AS c_acctbal, c_opt_in,
           nullif(c_comment, '') AS c_comment,
           nullif(string_split(c_email_address, '@')[2], '') AS c_email_domain
    FROM customer_exports
)
