-- primary_role: stated directly in SQL for its example parameters.
SELECT * FROM (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r
