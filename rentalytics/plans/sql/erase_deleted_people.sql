-- erase_deleted_people: users without the names and phones of people deleted before the day.
WITH gone AS (SELECT DISTINCT user_id FROM deleted_accounts WHERE deleted_on < TIMESTAMP '2025-06-30')
SELECT id, CASE WHEN user_id IS NULL THEN name END AS name, CASE WHEN user_id IS NULL THEN phone_number END AS phone_number, created_on, row_status
FROM users LEFT JOIN gone ON user_id = id
