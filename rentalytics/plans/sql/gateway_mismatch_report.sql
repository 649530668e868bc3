-- gateway_mismatch_report: stated directly in SQL for its example parameters.
SELECT payment_id, vendor_id, vendor_name, amount, gateway_payment_amount,
  CAST(amount - gateway_payment_amount AS DECIMAL(38,2)) AS stored_gap,
  CASE WHEN gateway_payment_amount IS NULL THEN 'no_gateway_amount' ELSE 'amount_differs' END AS reason
FROM ({payout_ledger}) l WHERE gateway_payment_amount IS NULL OR gateway_payment_amount <> amount
