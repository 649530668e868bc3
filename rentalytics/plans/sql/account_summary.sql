-- account_summary: stated directly in SQL for its example parameters.
WITH pb AS ({payout_balance}), sr AS ({subscription_revenue}), lt AS ({ledger_totals})
SELECT total_profit, total_remaining, total_subscription_amount, money_added,
       CAST(total_profit + total_remaining + total_subscription_amount + money_added AS DECIMAL(38,2)) AS total, expense,
       CAST(total_profit + total_remaining + total_subscription_amount + money_added - expense AS DECIMAL(38,2)) AS overall_total
FROM pb, sr, lt
