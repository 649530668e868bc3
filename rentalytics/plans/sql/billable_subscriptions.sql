-- billable_subscriptions: stated directly in SQL for its example parameters.
SELECT * FROM subscriptions WHERE row_status = 0 AND (status IS NULL OR lower(status) <> 'pending')
