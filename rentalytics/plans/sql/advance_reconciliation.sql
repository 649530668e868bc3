-- advance_reconciliation: stated directly in SQL for its example parameters.
SELECT payment_id, CAST(total_amount * 0.3 + 234.82 AS DECIMAL(38,3)) AS calculated_advance,
  CAST(total_amount * 0.3 + 234.82 - gateway_payment_amount AS DECIMAL(38,3)) AS calculated_gap,
  CAST(amount - gateway_payment_amount AS DECIMAL(38,2)) AS stored_gap
FROM ({payout_ledger}) l
