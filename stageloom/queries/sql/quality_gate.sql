WITH screened AS (
    SELECT *, string_split(c_email_address, '@')[2] AS c_email_domain,
           CASE WHEN coalesce(c_customer_id, '') = '' THEN 'no_id'
                WHEN greatest(length(c_customer_id), length(c_salutation), length(c_first_name),
                              length(c_last_name), length(c_preferred_cust_flag), length(c_birth_country),
                              length(c_email_address), length(c_mktsegment), length(c_comment)) > 1000
                    THEN 'too_long'
                WHEN c_acctbal IS NOT NULL AND try_cast(c_acctbal AS BIGINT) IS NULL THEN 'bad_number'
           END AS defect
    FROM customer_exports
),
groups AS (
    SELECT file_stem, c_customer_id, min(row_id) AS first_row_id, count(DISTINCT
               -- include: attributes
           ) AS n_variants
    FROM screened WHERE defect IS NULL GROUP BY ALL
)
SELECT row_id, file_stem, c_customer_id,
       coalesce(defect, CASE WHEN n_variants > 1 THEN 'conflict' WHEN row_id = first_row_id THEN 'accepted'
                             ELSE 'repeat' END) AS verdict
FROM screened LEFT JOIN groups USING (file_stem, c_customer_id)
