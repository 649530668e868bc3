-- customer_retention: monthly cohorts by first paid booking.
WITH paid AS (
  SELECT b.id, b.user_id, date_trunc('month', b.created_on)::DATE AS m, sum(coalesce(p.amount, 0)) AS revenue
  FROM car_bookings b JOIN ({successful_payments}) p ON p.booking_id = b.id
  WHERE b.user_id IS NOT NULL AND b.created_on IS NOT NULL GROUP BY ALL),
first AS (SELECT user_id, min(m) AS cohort FROM paid GROUP BY user_id),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT cohort AS cohort_month, date_diff('month', cohort, m) AS months_later, any_value(n) AS cohort_customers,
  count(DISTINCT user_id) AS customers, count(*) AS bookings, sum(revenue) AS revenue
FROM paid JOIN first USING (user_id) JOIN size USING (cohort) GROUP BY cohort, m
