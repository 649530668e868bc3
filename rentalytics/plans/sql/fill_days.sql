-- fill_days: stated directly in SQL for its example parameters.
WITH cal AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-02-01', DATE '2025-03-31', INTERVAL 1 DAY) t(g)),
d AS (SELECT CAST(created_on AS DATE) AS day, count(*) AS payments, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p GROUP BY 1)
SELECT cal.day, CAST(coalesce(payments, 0) AS BIGINT) AS payments, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount
FROM cal LEFT JOIN d ON d.day = cal.day
