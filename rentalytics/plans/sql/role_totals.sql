-- role_totals: stated directly in SQL for its example parameters.
SELECT count(DISTINCT user_id) FILTER (WHERE role_id = 1) AS total_customers,
       count(DISTINCT user_id) FILTER (WHERE role_id = 2) AS total_vendors FROM user_roles
