-- overall_totals: stated directly in SQL for its example parameters.
SELECT
  (SELECT count(DISTINCT r.user_id) FROM user_roles r WHERE r.role_id = 1 AND r.user_id IN (SELECT id FROM users)) AS overall_customers,
  (SELECT count(DISTINCT r.user_id) FROM user_roles r WHERE r.role_id = 2 AND r.user_id IN (SELECT id FROM users)) AS overall_vendors,
  (SELECT count(*) FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) b) AS overall_bookings,
  (SELECT count(DISTINCT d.user_id) FROM deleted_accounts d JOIN user_roles r ON r.user_id = d.user_id WHERE r.role_id = 1 AND d.user_id IN (SELECT id FROM users)) AS overall_deleted_customers,
  (SELECT count(DISTINCT d.user_id) FROM deleted_accounts d JOIN user_roles r ON r.user_id = d.user_id WHERE r.role_id = 2 AND d.user_id IN (SELECT id FROM users)) AS overall_deleted_vendors
