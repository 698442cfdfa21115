WITH rounded AS (
    SELECT file_stem, c_acctbal, try_cast(c_acctbal AS BIGINT) - c_acctbal AS gain FROM customer_exports
)
SELECT file_stem, count(c_acctbal) AS n_values, count(c_acctbal) - count(gain) AS n_unfit,
       count(*) FILTER (gain > 0) AS n_up, count(*) FILTER (gain < 0) AS n_down,
       count(*) FILTER (gain = 0) AS n_exact, count(*) FILTER (abs(gain) = 0.5) AS n_halves,
       coalesce(sum(abs(gain)), 0) AS total_loss
FROM rounded GROUP BY ALL
