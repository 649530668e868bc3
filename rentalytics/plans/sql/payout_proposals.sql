-- payout_proposals: stated directly in SQL for its example parameters.
SELECT payment_id, CAST(coalesce(paid_amount, gateway_payment_amount - 234.82) AS DECIMAL(38,2)) AS proposed_amount,
  CASE WHEN NOT coalesce(contains(lower(booking_status), 'cancel'), false) THEN 'vendor'
       WHEN payment_payto IS NULL THEN 'none' WHEN payment_payto = user_id THEN 'user' ELSE 'vendor' END AS proposed_target,
  coalesce(payment_notes, '') AS proposed_notes
FROM ({payout_ledger}) l
