-- latest_tracker: stated directly in SQL for its example parameters.
SELECT id, payment_id, car_booking_id, payto, amount_paid, profit, notes FROM (SELECT * FROM payment_tracker WHERE payment_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY id DESC) = 1) t
