WITH files AS (
    SELECT file_stem, row_number() OVER (ORDER BY file_stem) AS file_no FROM customer_exports GROUP BY file_stem
),
records AS (
    SELECT * FROM customer_exports JOIN files USING (file_stem)
    WHERE c_customer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY file_stem, c_customer_id ORDER BY row_id DESC) = 1
),
compared AS (
    SELECT coalesce(a.file_no, b.file_no + 1) AS file_no,
           coalesce(a.c_customer_id, b.c_customer_id) AS c_customer_id,
           CASE WHEN b.row_id IS NULL THEN 'insert' WHEN a.row_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           concat_ws(',',
               IF(a.c_acctbal IS DISTINCT FROM b.c_acctbal, 'c_acctbal', NULL),
               IF(a.c_birth_country IS DISTINCT FROM b.c_birth_country, 'c_birth_country', NULL),
               IF(a.c_birth_year IS DISTINCT FROM b.c_birth_year, 'c_birth_year', NULL),
               IF(a.c_comment IS DISTINCT FROM b.c_comment, 'c_comment', NULL),
               IF(a.c_current_addr_sk IS DISTINCT FROM b.c_current_addr_sk, 'c_current_addr_sk', NULL),
               IF(a.c_customer_sk IS DISTINCT FROM b.c_customer_sk, 'c_customer_sk', NULL),
               IF(a.c_email_address IS DISTINCT FROM b.c_email_address, 'c_email_address', NULL),
               IF(a.c_first_name IS DISTINCT FROM b.c_first_name, 'c_first_name', NULL),
               IF(a.c_last_name IS DISTINCT FROM b.c_last_name, 'c_last_name', NULL),
               IF(a.c_mktsegment IS DISTINCT FROM b.c_mktsegment, 'c_mktsegment', NULL),
               IF(a.c_opt_in IS DISTINCT FROM b.c_opt_in, 'c_opt_in', NULL),
               IF(a.c_preferred_cust_flag IS DISTINCT FROM b.c_preferred_cust_flag, 'c_preferred_cust_flag', NULL),
               IF(a.c_salutation IS DISTINCT FROM b.c_salutation, 'c_salutation', NULL)) AS differing,
           b.row_id AS before_row_id, a.row_id AS after_row_id
    FROM records a FULL JOIN records b ON b.c_customer_id = a.c_customer_id AND b.file_no + 1 = a.file_no
)
SELECT file_stem, c_customer_id, change_type, IF(change_type = 'update', differing, NULL) AS changed_columns,
       before_row_id, after_row_id
FROM compared JOIN files USING (file_no)
WHERE differing <> '' OR change_type <> 'update'
