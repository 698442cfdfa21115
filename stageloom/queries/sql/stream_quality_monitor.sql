SELECT file_stem, timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
       count(*) AS n_records, count(*) FILTER (coalesce(c_customer_id, '') = '') AS n_null_ids,
       count(*) FILTER (coalesce(string_split(c_email_address, '@')[2], '') = '') AS n_no_domain,
       count(*) FILTER (length(c_comment) > 1000) AS n_too_long
FROM customer_exports GROUP BY ALL
