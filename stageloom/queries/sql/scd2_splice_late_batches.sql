WITH
-- include: pooled_rows
,
records AS (
    SELECT COLUMNS('^c_'), etl_datetime, created_by FROM pooled
    QUALIFY row_number() OVER (PARTITION BY c_customer_id, created_by ORDER BY is_batch DESC, row_id DESC) = 1
),
-- include: versions_of_records
SELECT COLUMNS('^c_'), version_no, etl_datetime, created_by, closed_by, is_current FROM versions
