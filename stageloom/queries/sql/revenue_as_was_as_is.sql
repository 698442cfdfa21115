WITH
-- include: orders_with_versions
SELECT date_trunc('month', timezone('UTC', ordered_at))::DATE AS order_month,
       o.c_mktsegment AS segment_then, latest.c_mktsegment AS segment_now, count(*) AS n_orders,
       coalesce(sum(net_paid), 0)::DECIMAL(22, 2) AS revenue
FROM orders_with_versions o LEFT JOIN (FROM periods WHERE valid_to IS NULL) latest USING (c_customer_id)
WHERE ordered_at IS NOT NULL
GROUP BY ALL
