-- successful_payments: stated directly in SQL for its example parameters.
SELECT * FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') s
