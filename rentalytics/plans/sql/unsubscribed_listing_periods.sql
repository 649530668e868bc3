-- unsubscribed_listing_periods: each vendor's listed cars on every day without a subscription, joined into runs of days.
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
listed AS (
  SELECT c.vendor_id, day, count(DISTINCT c.id) AS cars FROM vendor_cars c JOIN vendor_car_listings l ON l.vendor_car_id = c.id
  JOIN days ON coalesce(l.start_listing_date::DATE, day) <= day AND l.end_listing_date::DATE > day
  WHERE c.vendor_id IS NOT NULL AND coalesce(c.row_status, 0) = 0 AND coalesce(l.row_status, 0) = 0 AND coalesce(l.is_cancelled, 0) = 0
  GROUP BY c.vendor_id, day),
covered AS (
  SELECT DISTINCT vendor_id, day FROM subscriptions
  JOIN days ON coalesce(start_date::DATE, day) <= day AND end_date::DATE >= day
  WHERE coalesce(row_status, 0) = 0 AND coalesce(upper(rtrim(status)), '') <> 'INACTIVE'),
lost AS (SELECT l.* FROM listed l ANTI JOIN covered c ON c.vendor_id = l.vendor_id AND c.day = l.day),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY vendor_id ORDER BY day)::INT AS run FROM lost)
SELECT vendor_id, min(day) AS first_day, max(day) AS last_day, sum(cars)::BIGINT AS car_days FROM runs GROUP BY vendor_id, run
