-- sales_report_restatement: each day's figures at 10:00 the next morning and now.
WITH paid AS (
  SELECT b.id, b.created_on::DATE AS day, sum(coalesce(p.amount, 0)) AS rev,
    coalesce(bool_or(p.created_on < b.created_on::DATE + INTERVAL 34 HOUR), false) AS early,
    coalesce(sum(p.amount) FILTER (p.created_on < b.created_on::DATE + INTERVAL 34 HOUR), 0) AS early_rev
  FROM car_bookings b JOIN ({successful_payments}) p ON p.booking_id = b.id GROUP BY ALL),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
figures AS (
  SELECT day, count(*) FILTER (early) AS rb, coalesce(sum(early_rev), 0) AS rr, count(id) AS cb, coalesce(sum(rev), 0) AS cr
  FROM days LEFT JOIN paid USING (day) GROUP BY day)
SELECT day, rb AS reported_bookings, rr AS reported_revenue, cb AS current_bookings, cr AS current_revenue,
  cb - rb AS bookings_change, cr - rr AS revenue_change FROM figures
