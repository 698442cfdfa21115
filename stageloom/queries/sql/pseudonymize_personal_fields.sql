SELECT row_id, file_stem, c_customer_id,
       sha256('demo-salt:' || nullif(c_first_name, '')) AS first_name_token,
       sha256('demo-salt:' || nullif(c_last_name, '')) AS last_name_token,
       sha256('demo-salt:' || nullif(
           translate(trim(c_email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '')) AS email_token
FROM customer_exports
