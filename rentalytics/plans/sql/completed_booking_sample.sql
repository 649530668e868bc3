-- completed_booking_sample: stated directly in SQL for its example parameters.
SELECT id, created_on, CAST(created_on AS DATE) AS created_date, strftime(created_on, '%Y-%m-%d') AS created_day
FROM car_bookings WHERE upper(rtrim(status)) = 'COMPLETE SUCCESSFULLY' ORDER BY id LIMIT 3
