-- paid_bookings: stated directly in SQL for its example parameters.
SELECT p.id AS payment_id, p.booking_id, p.vendor_id, p.amount, p.created_on AS payment_created_on,
       b.user_id, b.price, b.status AS booking_status, b.created_on AS booking_created_on
FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id
