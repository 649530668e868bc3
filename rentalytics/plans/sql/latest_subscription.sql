-- latest_subscription: stated directly in SQL for its example parameters.
SELECT * FROM (SELECT vendor_id, id, status, amount, start_date, end_date, row_status FROM subscriptions WHERE vendor_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY end_date DESC NULLS LAST, id DESC) = 1) l
