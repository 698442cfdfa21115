WITH
-- include: last_export_records
,
-- include: versions_of_records
SELECT COLUMNS('^c_'), version_no, created_by, closed_by, is_current FROM versions
