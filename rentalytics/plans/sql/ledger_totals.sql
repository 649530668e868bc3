-- ledger_totals: stated directly in SQL for its example parameters.
SELECT CAST(coalesce(sum(amount) FILTER (WHERE upper(rtrim(transaction_type)) = 'MONEY_ADDED'), 0) AS DECIMAL(38,2)) AS money_added,
       CAST(coalesce(sum(amount) FILTER (WHERE upper(rtrim(transaction_type)) = 'EXPENSE'), 0) AS DECIMAL(38,2)) AS expense
FROM account_transactions WHERE row_status = 0
