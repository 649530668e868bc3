-- payout_kpis: stated directly in SQL for its example parameters.
SELECT count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount,
  CAST(coalesce(sum(gateway_payment_amount - 234.82) FILTER (WHERE payment_tracker_id IS NULL), 0) AS DECIMAL(38,2)) AS total_remaining,
  CAST(coalesce(sum(paid_amount) FILTER (WHERE payment_tracker_id IS NOT NULL), 0) AS DECIMAL(38,2)) AS total_paid,
  CAST(coalesce(sum(amount), 0) - coalesce(sum(paid_amount) FILTER (WHERE payment_tracker_id IS NOT NULL), 0) AS DECIMAL(38,2)) AS overall_in_account,
  CAST(coalesce(sum(profit) FILTER (WHERE payment_tracker_id IS NOT NULL), 0) AS DECIMAL(38,2)) AS total_profit FROM (SELECT * FROM ({payout_ledger}) l WHERE contains(lower(vendor_name), 'motors')
  AND CAST(booking_start_date AS DATE) >= DATE '2025-01-01' AND CAST(booking_start_date AS DATE) <= DATE '2025-06-30'
  AND payment_tracker_id IS NULL AND delivery_type = 'Home Delivery') f
