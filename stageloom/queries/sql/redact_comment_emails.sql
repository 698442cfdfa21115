SELECT row_id, c_customer_id,
       regexp_replace(c_comment, '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)', '***@\1', 'g') AS c_comment,
       len(regexp_extract_all(h.c_comment, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+')) AS n_redacted
FROM customer_history h
WHERE h.c_comment IS NOT NULL
