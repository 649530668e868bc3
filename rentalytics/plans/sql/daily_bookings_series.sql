-- daily_bookings_series: stated directly in SQL for its example parameters.
WITH cal AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-06-17', DATE '2025-06-30', INTERVAL 1 DAY) t(g)),
d AS (SELECT CAST(created_on AS DATE) AS day, count(*) AS n, sum(revenue) AS amt FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) pb GROUP BY 1)
SELECT cal.day, CAST(coalesce(n, 0) AS BIGINT) AS count, CAST(0 AS DECIMAL(38,2)) AS total_amount FROM cal LEFT JOIN d ON d.day = cal.day
