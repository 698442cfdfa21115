-- Of `records`, one per customer and source, those that differ from the one before.
versions AS (
    SELECT * EXCLUDE (attributes),
           row_number() OVER by_source AS version_no,
           lead(created_by) OVER by_source AS closed_by,
           IF(lead(created_by) OVER by_source IS NULL, 'Y', 'N') AS is_current
    FROM (
        SELECT *,
               -- include: attributes
               AS attributes
        FROM records
        QUALIFY attributes IS DISTINCT FROM
                lag(attributes) OVER (PARTITION BY c_customer_id ORDER BY created_by)
    )
    WINDOW by_source AS (PARTITION BY c_customer_id ORDER BY created_by)
)
