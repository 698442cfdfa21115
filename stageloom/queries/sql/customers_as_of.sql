WITH
-- include: periods
SELECT COLUMNS('^c_'), created_by, etl_datetime AS valid_from, valid_to
FROM periods, (SELECT TIMESTAMPTZ '2024-04-15 00:00:00+00' AS as_of)
WHERE etl_datetime <= as_of AND (valid_to IS NULL OR valid_to > as_of)
