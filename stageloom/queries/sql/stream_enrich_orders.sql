WITH
-- include: orders_with_versions
SELECT * EXCLUDE (version_row_id, c_preferred_cust_flag) FROM orders_with_versions
