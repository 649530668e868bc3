-- payments_in_date_range: stated directly in SQL for its example parameters.
SELECT DISTINCT id, booking_id, vendor_id, amount, status, created_on, row_status
FROM payment WHERE created_on >= TIMESTAMP '2025-03-01' AND created_on < TIMESTAMP '2025-04-01'
