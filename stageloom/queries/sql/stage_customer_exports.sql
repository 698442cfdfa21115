WITH
-- include: staged_exports
SELECT row_id, COLUMNS('^c_'), 'Y' AS is_current,
       date_trunc('second', max(received_at) OVER (PARTITION BY created_by)) AS etl_datetime,
       created_by, NULL::TIMESTAMPTZ AS deactivated_date
FROM staged
