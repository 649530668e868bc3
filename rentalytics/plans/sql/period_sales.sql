-- period_sales: stated directly in SQL for its example parameters.
SELECT 'Q1' AS label, DATE '2025-01-01' AS from_date, DATE '2025-03-31' AS to_date,
  (SELECT count(*) FROM users u JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = u.id WHERE r.role_id = 1 AND u.created_on >= TIMESTAMP '2025-01-01' AND u.created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_new_users,
  (SELECT count(*) FROM users u JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = u.id WHERE r.role_id = 2 AND u.created_on >= TIMESTAMP '2025-01-01' AND u.created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_new_vendors,
  (SELECT count(*) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b WHERE created_on >= TIMESTAMP '2025-01-01' AND created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_bookings,
  (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b WHERE created_on >= TIMESTAMP '2025-01-01' AND created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_revenue
UNION ALL
SELECT 'March' AS label, DATE '2025-03-01' AS from_date, DATE '2025-03-31' AS to_date,
  (SELECT count(*) FROM users u JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = u.id WHERE r.role_id = 1 AND u.created_on >= TIMESTAMP '2025-03-01' AND u.created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_new_users,
  (SELECT count(*) FROM users u JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = u.id WHERE r.role_id = 2 AND u.created_on >= TIMESTAMP '2025-03-01' AND u.created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_new_vendors,
  (SELECT count(*) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b WHERE created_on >= TIMESTAMP '2025-03-01' AND created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_bookings,
  (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b WHERE created_on >= TIMESTAMP '2025-03-01' AND created_on < CAST(DATE '2025-03-31' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_revenue
UNION ALL
SELECT 'Empty' AS label, DATE '2025-04-10' AS from_date, DATE '2025-04-01' AS to_date,
  (SELECT count(*) FROM users u JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = u.id WHERE r.role_id = 1 AND u.created_on >= TIMESTAMP '2025-04-10' AND u.created_on < CAST(DATE '2025-04-01' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_new_users,
  (SELECT count(*) FROM users u JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = u.id WHERE r.role_id = 2 AND u.created_on >= TIMESTAMP '2025-04-10' AND u.created_on < CAST(DATE '2025-04-01' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_new_vendors,
  (SELECT count(*) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b WHERE created_on >= TIMESTAMP '2025-04-10' AND created_on < CAST(DATE '2025-04-01' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_bookings,
  (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b WHERE created_on >= TIMESTAMP '2025-04-10' AND created_on < CAST(DATE '2025-04-01' + INTERVAL 1 DAY AS TIMESTAMP)) AS total_revenue
