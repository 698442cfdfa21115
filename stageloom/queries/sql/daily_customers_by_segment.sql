WITH
-- include: periods
,
days AS (
    SELECT day::DATE AS report_date, timezone('UTC', day + INTERVAL 1 DAY) AS day_end
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) AS series(day)
)
SELECT report_date, c_mktsegment, count(*) AS n_customers,
       coalesce(sum(c_acctbal), 0)::DECIMAL(38, 0) AS total_balance
FROM days JOIN periods ON etl_datetime < day_end AND day_end <= coalesce(valid_to, 'infinity')
GROUP BY ALL
