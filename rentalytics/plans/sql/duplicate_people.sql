-- duplicate_people: accounts grouped by the last ten digits of their phone number.
WITH accounts AS (
  SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits, id IN (SELECT user_id FROM deleted_accounts) AS gone FROM users),
keyed AS (SELECT *, CASE WHEN length(digits) >= 10 THEN right(digits, 10) ELSE 'account ' || id END AS number FROM accounts)
SELECT id AS user_id, min(id) OVER same AS person_id, count(*) OVER same AS accounts, count(*) FILTER (gone) OVER same AS deleted
FROM keyed WINDOW same AS (PARTITION BY number)
