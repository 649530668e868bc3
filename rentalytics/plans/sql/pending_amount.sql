-- pending_amount: stated directly in SQL for its example parameters.
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS pending_amount
FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'CREATED') p
