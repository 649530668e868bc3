-- settlement_run: open payments of the ledger, paid or held, per vendor.
WITH due AS (
  SELECT vendor_id, gateway_payment_amount - 234.82 AS payable,
    coalesce(vendor_id IS NOT NULL AND NOT contains(lower(booking_status), 'cancel')
      AND booking_end_date::DATE < DATE '2025-06-30' AND gateway_payment_amount > 234.82, false) AS paid
  FROM ({payout_ledger}) WHERE payment_tracker_id IS NULL)
SELECT vendor_id, count(*) FILTER (paid) AS paid_payments, coalesce(sum(payable) FILTER (paid), 0)::DECIMAL(38,2) AS paid_amount,
  count(*) FILTER (NOT paid) AS held_payments
FROM due GROUP BY vendor_id
