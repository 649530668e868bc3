-- Day-wise report for 2025-01-01 .. 2025-03-31, stated directly in SQL.
WITH pay AS (
  SELECT DISTINCT id, booking_id, amount FROM payment
  WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS'
),
per_booking AS (
  SELECT b.id, CAST(b.created_on AS DATE) AS d, any_value(b.price) AS price, sum(p.amount) AS revenue
  FROM pay p JOIN car_bookings b ON p.booking_id = b.id
  WHERE b.created_on >= TIMESTAMP '2025-01-01' AND b.created_on < TIMESTAMP '2025-04-01'
  GROUP BY b.id, CAST(b.created_on AS DATE)
),
bk AS (
  SELECT d, count(*) AS total_bookings, sum(revenue) AS total_revenue,
         sum(coalesce(price, 0)) AS total_profit
  FROM per_booking GROUP BY d
),
roles AS (
  SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) GROUP BY user_id
),
su AS (
  SELECT CAST(u.created_on AS DATE) AS d,
         count(*) FILTER (WHERE r.role_id = 1) AS total_users,
         count(*) FILTER (WHERE r.role_id = 2) AS total_vendors
  FROM users u LEFT JOIN roles r ON r.user_id = u.id
  WHERE u.created_on >= TIMESTAMP '2025-01-01' AND u.created_on < TIMESTAMP '2025-04-01'
  GROUP BY 1
),
dl AS (
  SELECT CAST(a.deleted_on AS DATE) AS d,
         count(*) FILTER (WHERE r.role_id = 1) AS deleted_users,
         count(*) FILTER (WHERE r.role_id = 2) AS deleted_vendors
  FROM deleted_accounts a LEFT JOIN roles r ON r.user_id = a.user_id
  WHERE a.deleted_on >= TIMESTAMP '2025-01-01' AND a.deleted_on < TIMESTAMP '2025-04-01'
  GROUP BY 1
),
cal AS (
  SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) t(g)
)
SELECT cal.d AS date,
       CAST(coalesce(total_bookings, 0) AS BIGINT) AS total_bookings,
       CAST(coalesce(total_users, 0) AS BIGINT) AS total_users,
       CAST(coalesce(total_vendors, 0) AS BIGINT) AS total_vendors,
       CAST(coalesce(total_revenue, 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(total_profit, 0) AS DECIMAL(38,2)) AS total_profit,
       CAST(coalesce(deleted_users, 0) AS BIGINT) AS deleted_users,
       CAST(coalesce(deleted_vendors, 0) AS BIGINT) AS deleted_vendors
FROM cal LEFT JOIN bk ON bk.d = cal.d LEFT JOIN su ON su.d = cal.d LEFT JOIN dl ON dl.d = cal.d
ORDER BY 1
