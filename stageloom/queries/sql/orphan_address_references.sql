SELECT row_id, c_customer_id, c_current_addr_sk, created_by, address_known_at,
       IF(address_known_at IS NULL, 'missing', 'late') AS problem
FROM customer_history
LEFT JOIN (SELECT ca_address_sk, min(etl_datetime) AS address_known_at FROM address_history GROUP BY ALL)
  ON ca_address_sk = c_current_addr_sk
WHERE c_current_addr_sk IS NOT NULL AND (address_known_at IS NULL OR address_known_at > etl_datetime)
