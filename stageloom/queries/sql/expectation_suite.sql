WITH outcomes AS (
    SELECT file_stem, coalesce(c_customer_id, '') <> '' AS id_filled,
           c_customer_id SIMILAR TO 'C[0-9]{12}' AS id_form,
           nullif(count(c_customer_id) OVER (PARTITION BY file_stem, c_customer_id), 0) = 1 AS id_unique,
           c_email_address SIMILAR TO '[^@ ]+@[^@ ]+' AS email_form,
           c_birth_year BETWEEN 1900 AND 2024 AS birth_year_range,
           c_preferred_cust_flag IN ('Y', 'N') AS flag_values,
           length(c_comment) <= 1000 AS comment_length
    FROM customer_exports
)
SELECT file_stem, rule_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_failed,
       100 * n_failed <= n_checked AS passed
FROM outcomes UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE file_stem)))
GROUP BY file_stem, rule_name
