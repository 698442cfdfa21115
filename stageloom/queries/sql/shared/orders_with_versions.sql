-- include: periods
,
orders_with_versions AS (
    SELECT o.*, v.row_id AS version_row_id, v.c_mktsegment, v.c_email_domain,
           v.c_preferred_cust_flag, v.created_by
    FROM (SELECT DISTINCT order_id, c_customer_id, ordered_at, net_paid FROM web_orders) o
    LEFT JOIN periods v
      ON v.c_customer_id = o.c_customer_id AND v.etl_datetime <= o.ordered_at
     AND o.ordered_at < coalesce(v.valid_to, 'infinity')
)
