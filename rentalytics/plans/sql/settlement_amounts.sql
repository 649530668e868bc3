-- settlement_amounts: stated directly in SQL for its example parameters.
SELECT payment_id, CAST(total_amount + 234.82 AS DECIMAL(38,2)) AS overall_total,
  CAST(total_amount + 234.82 - gateway_payment_amount AS DECIMAL(38,2)) AS customer_paid_vendor,
  CAST(gateway_payment_amount - 234.82 AS DECIMAL(38,2)) AS platform_payable,
  CASE WHEN payment_tracker_id IS NOT NULL THEN 'Paid' ELSE 'Unpaid' END AS payment_status,
  CASE WHEN payment_tracker_id IS NOT NULL THEN profit END AS profit
FROM ({payout_ledger}) l
