WITH cells AS (
    SELECT *, column_name IN ('c_customer_sk', 'c_current_addr_sk', 'c_birth_year', 'c_acctbal') AS is_number,
           IF(is_number AND isfinite(try_cast(value AS DOUBLE)), value::DOUBLE, NULL) AS number
    FROM (
        SELECT file_stem, COLUMNS('^c_')::VARCHAR
        FROM (SELECT * REPLACE (IF(c_acctbal = 0, 0, c_acctbal) AS c_acctbal) FROM customer_exports)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^c_')))
)
SELECT file_stem, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
       min(number) AS min_number, max(number) AS max_number,
       max(length(value)) FILTER (NOT is_number AND column_name <> 'c_opt_in') AS max_length
FROM cells GROUP BY ALL
