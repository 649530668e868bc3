-- dashboard_summary: stated directly in SQL for its example parameters.
SELECT (SELECT count(*) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) a) AS total_bookings,
  (SELECT count(DISTINCT user_id) FROM user_roles WHERE role_id = 1) AS total_customers,
  (SELECT count(DISTINCT user_id) FROM user_roles WHERE role_id = 2) AS total_vendors,
  (SELECT count(DISTINCT d.user_id) FROM deleted_accounts d JOIN user_roles r ON r.user_id = d.user_id WHERE r.role_id = 1) AS total_deleted_customers,
  (SELECT count(DISTINCT d.user_id) FROM deleted_accounts d JOIN user_roles r ON r.user_id = d.user_id WHERE r.role_id = 2) AS total_deleted_vendors,
  (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b) AS gross_earnings,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'CREATED') c) AS pending_amount
