-- dedupe_payments: stated directly in SQL for its example parameters.
SELECT DISTINCT * FROM payment
