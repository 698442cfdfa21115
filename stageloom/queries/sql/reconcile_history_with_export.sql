WITH
-- include: last_export_records
,
-- include: current_versions
,
compared AS (
    SELECT coalesce(s.c_customer_id, t.c_customer_id) AS c_customer_id,
           concat_ws(',',
               IF(s.c_acctbal IS DISTINCT FROM t.c_acctbal, 'c_acctbal', NULL),
               IF(s.c_birth_country IS DISTINCT FROM t.c_birth_country, 'c_birth_country', NULL),
               IF(s.c_birth_year IS DISTINCT FROM t.c_birth_year, 'c_birth_year', NULL),
               IF(s.c_comment IS DISTINCT FROM t.c_comment, 'c_comment', NULL),
               IF(s.c_current_addr_sk IS DISTINCT FROM t.c_current_addr_sk, 'c_current_addr_sk', NULL),
               IF(s.c_customer_sk IS DISTINCT FROM t.c_customer_sk, 'c_customer_sk', NULL),
               IF(s.c_email_domain IS DISTINCT FROM t.c_email_domain, 'c_email_domain', NULL),
               IF(s.c_mktsegment IS DISTINCT FROM t.c_mktsegment, 'c_mktsegment', NULL),
               IF(s.c_opt_in IS DISTINCT FROM t.c_opt_in, 'c_opt_in', NULL),
               IF(s.c_preferred_cust_flag IS DISTINCT FROM t.c_preferred_cust_flag, 'c_preferred_cust_flag', NULL),
               IF(s.c_salutation IS DISTINCT FROM t.c_salutation, 'c_salutation', NULL)) AS differing,
           CASE WHEN t.c_customer_id IS NULL THEN 'only_source' WHEN s.c_customer_id IS NULL THEN 'only_target'
                WHEN differing <> '' THEN 'differs' ELSE 'equal' END AS outcome
    FROM (FROM records WHERE created_by = (SELECT max(file_stem) FROM customer_exports)) s
    FULL JOIN current_versions t ON t.c_customer_id = s.c_customer_id
)
SELECT c_customer_id, outcome, IF(outcome = 'differs', differing, NULL) AS differing_columns FROM compared
