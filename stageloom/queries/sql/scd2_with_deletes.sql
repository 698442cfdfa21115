WITH
-- include: last_export_records
,
files AS (SELECT created_by, row_number() OVER (ORDER BY created_by) AS file_no FROM staged GROUP BY created_by),
-- Within a run, the number of the file and the count of equal records rise in step.
placed AS (
    SELECT *, file_no - row_number() OVER (
               PARTITION BY c_customer_id,
               -- include: attributes
               ORDER BY file_no) AS run
    FROM records JOIN files USING (created_by)
),
runs AS (
    SELECT COLUMNS('^c_'), run, min(created_by) AS created_by, max(file_no) AS last_file_no
    FROM placed GROUP BY ALL
)
SELECT r.* EXCLUDE (run, last_file_no), f.created_by AS closed_by,
       CASE WHEN p.file_no IS NOT NULL THEN 'changed' WHEN f.file_no IS NOT NULL THEN 'deleted' END AS end_reason,
       IF(f.file_no IS NULL, 'Y', 'N') AS is_current
FROM runs r
LEFT JOIN files f ON f.file_no = r.last_file_no + 1
LEFT JOIN placed p ON p.c_customer_id = r.c_customer_id AND p.file_no = f.file_no
