WITH marked AS (
    SELECT *,
           -- include: attributes
           AS attributes,
           c_customer_id IS NULL OR attributes IS DISTINCT FROM lag(attributes) OVER by_time AS starts
    FROM customer_history
    WINDOW by_time AS (PARTITION BY c_customer_id ORDER BY etl_datetime, row_id)
),
runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY c_customer_id ORDER BY etl_datetime, row_id) AS run
    FROM marked
)
SELECT * EXCLUDE (attributes, starts, run) REPLACE (
           last(is_current) OVER whole_run AS is_current,
           last(deactivated_date) OVER whole_run AS deactivated_date),
       count(*) OVER whole_run AS n_merged
FROM runs
WINDOW whole_run AS (
    PARTITION BY c_customer_id, run ORDER BY etl_datetime, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY starts
