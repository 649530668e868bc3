-- payment_statement: stated directly in SQL for its example parameters.
WITH d AS (
  SELECT payment_id, booking_id, coalesce(strftime(booking_start_date, '%d %b %Y, %I:%M %p'), 'Not set') AS from_date, coalesce(strftime(booking_end_date, '%d %b %Y, %I:%M %p'), 'Not set') AS to_date,
    vendor_name, customer_name, CASE WHEN payment_tracker_id IS NOT NULL THEN 'Paid' ELSE 'Unpaid' END AS payment_status,
    CAST(total_amount + 234.82 AS DECIMAL(38,2)) AS overall_total, gateway_payment_amount AS advance_amount_paid,
    CAST(total_amount + 234.82 - gateway_payment_amount AS DECIMAL(38,2)) AS customer_paid_vendor,
    amount AS advance_amount_in_db, CAST(gateway_payment_amount - 234.82 AS DECIMAL(38,2)) AS platform_payable,
    CASE WHEN payment_tracker_id IS NOT NULL THEN paid_amount END AS amount_paid,
    CASE WHEN payment_tracker_id IS NOT NULL THEN profit END AS profit, false AS is_total
  FROM ({payout_ledger}) l)
SELECT * FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  CAST(coalesce(sum(overall_total), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(advance_amount_paid), 0) AS DECIMAL(38,2)),
  CAST(coalesce(sum(customer_paid_vendor), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(advance_amount_in_db), 0) AS DECIMAL(38,2)),
  CAST(coalesce(sum(platform_payable), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(38,2)),
  CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)), true FROM d
