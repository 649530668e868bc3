-- deleted_totals: stated directly in SQL for its example parameters.
SELECT count(DISTINCT d.user_id) FILTER (WHERE r.role_id = 1) AS total_deleted_customers,
       count(DISTINCT d.user_id) FILTER (WHERE r.role_id = 2) AS total_deleted_vendors
FROM deleted_accounts d JOIN user_roles r ON r.user_id = d.user_id
