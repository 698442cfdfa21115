WITH
-- include: periods
SELECT h.*, IF(h.is_current = 'N' AND p.valid_to < TIMESTAMPTZ '2024-05-01 00:00:00+00', 'archive', 'live') AS stored_in
FROM customer_history h LEFT JOIN periods p USING (row_id)
