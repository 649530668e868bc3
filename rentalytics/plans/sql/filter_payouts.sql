-- filter_payouts: stated directly in SQL for its example parameters.
SELECT payment_id, vendor_name, booking_start_date, booking_status, delivery_type, payment_tracker_id,
  amount, gateway_payment_amount, paid_amount, profit FROM (SELECT * FROM ({payout_ledger}) l WHERE contains(lower(vendor_name), 'motors')
  AND CAST(booking_start_date AS DATE) >= DATE '2025-01-01' AND CAST(booking_start_date AS DATE) <= DATE '2025-06-30'
  AND payment_tracker_id IS NULL AND delivery_type = 'Home Delivery') f
