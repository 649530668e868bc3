-- cash_book: live entries of the two cash types with their running balance.
SELECT id, transaction_date, notes, money_in, money_out,
  CAST(sum(money_in - money_out) OVER (ORDER BY transaction_date NULLS FIRST, id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS balance
FROM (SELECT id, transaction_date, notes,
        CASE WHEN upper(rtrim(transaction_type)) = 'MONEY_ADDED' THEN coalesce(amount, 0) ELSE 0 END AS money_in,
        CASE WHEN upper(rtrim(transaction_type)) = 'EXPENSE' THEN coalesce(amount, 0) ELSE 0 END AS money_out
      FROM account_transactions
      WHERE row_status = 0 AND upper(rtrim(transaction_type)) IN ('MONEY_ADDED', 'EXPENSE')) e
