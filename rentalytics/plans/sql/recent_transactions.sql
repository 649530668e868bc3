-- recent_transactions: stated directly in SQL for its example parameters.
SELECT id, transaction_type, amount, notes, transaction_date, created_on FROM account_transactions
WHERE row_status = 0 ORDER BY transaction_date DESC NULLS LAST, id DESC LIMIT 50
