-- daily_deletions: stated directly in SQL for its example parameters.
SELECT CAST(a.deleted_on AS DATE) AS day,
       count(*) FILTER (WHERE r.role_id = 1) AS deleted_users, count(*) FILTER (WHERE r.role_id = 2) AS deleted_vendors
FROM deleted_accounts a LEFT JOIN (SELECT user_id, min(role_id) AS role_id FROM user_roles WHERE role_id IN (1, 2) AND user_id IS NOT NULL GROUP BY user_id) r ON r.user_id = a.user_id
WHERE a.deleted_on >= TIMESTAMP '2025-01-01' AND a.deleted_on < TIMESTAMP '2025-04-01' GROUP BY 1
