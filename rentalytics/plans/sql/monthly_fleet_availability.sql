-- monthly_fleet_availability: car-days listed, paused and on offer, counted day by day.
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
listed AS (
  SELECT DISTINCT c.id, c.vendor_id, day FROM vendor_cars c JOIN vendor_car_listings l ON l.vendor_car_id = c.id
  JOIN days ON coalesce(l.start_listing_date::DATE, day) <= day AND l.end_listing_date::DATE > day
  WHERE coalesce(c.row_status, 0) = 0 AND coalesce(l.row_status, 0) = 0 AND coalesce(l.is_cancelled, 0) = 0),
paused AS (
  SELECT DISTINCT vendor_car_id AS id, day FROM pause_listings p
  JOIN days ON coalesce(p.start_date::DATE, day) <= day AND p.end_date::DATE >= day WHERE coalesce(p.row_status, 0) = 0)
SELECT vendor_id, date_trunc('month', l.day)::DATE AS month, count(DISTINCT l.id) AS cars, count(*) AS listed_days,
  count(p.id) AS paused_days, count(*) - count(p.id) AS offered_days
FROM listed l LEFT JOIN paused p ON p.id = l.id AND p.day = l.day GROUP BY ALL
