-- booking_totals: stated directly in SQL for its example parameters.
SELECT count(*) AS total_bookings, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS gross_earnings FROM (SELECT b.id AS booking_id, any_value(b.user_id) AS user_id, any_value(b.price) AS price,
          any_value(b.created_on) AS created_on, sum(p.amount) AS revenue
   FROM (SELECT DISTINCT * FROM payment WHERE row_status = 0 AND upper(rtrim(status)) = 'SUCCESS') p JOIN car_bookings b ON p.booking_id = b.id GROUP BY b.id) pb
