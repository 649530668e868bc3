-- listing_status_spans: the status of every car on every day, joined into runs of days.
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
listed AS (
  SELECT DISTINCT c.id, day FROM vendor_cars c JOIN vendor_car_listings l ON l.vendor_car_id = c.id
  JOIN days ON coalesce(l.start_listing_date::DATE, day) <= day AND l.end_listing_date::DATE > day
  WHERE coalesce(c.row_status, 0) = 0 AND coalesce(l.row_status, 0) = 0 AND coalesce(l.is_cancelled, 0) = 0),
paused AS (
  SELECT DISTINCT vendor_car_id AS id, day FROM pause_listings p
  JOIN days ON coalesce(p.start_date::DATE, day) <= day AND p.end_date::DATE >= day WHERE coalesce(p.row_status, 0) = 0),
status AS (
  SELECT l.id, l.day, CASE WHEN p.id IS NULL THEN 'offered' ELSE 'paused' END AS status
  FROM listed l LEFT JOIN paused p ON p.id = l.id AND p.day = l.day),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY id, status ORDER BY day)::INT AS run FROM status)
SELECT id AS car_id, min(day) AS first_day, max(day) AS last_day, status FROM runs GROUP BY id, status, run
