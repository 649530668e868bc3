-- payout_balance: stated directly in SQL for its example parameters.
SELECT CAST(coalesce(sum(t.profit) FILTER (WHERE t.id IS NOT NULL), 0) AS DECIMAL(38,2)) AS total_profit,
       CAST(coalesce(sum(p.amount) FILTER (WHERE t.id IS NULL), 0) AS DECIMAL(38,2)) AS total_remaining
FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p LEFT JOIN (SELECT * FROM payment_tracker WHERE payment_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY id DESC) = 1) t ON t.payment_id = p.id
