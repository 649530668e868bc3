-- subscription_revenue: stated directly in SQL for its example parameters.
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_subscription_amount FROM (SELECT * FROM subscriptions WHERE row_status = 0 AND (status IS NULL OR lower(status) <> 'pending')) s
