-- car_presence_segments: stated directly in SQL for its example parameters.
SELECT CASE WHEN car_id IS NULL THEN 'NoCar' WHEN listing_history_count = 0 THEN 'OnboardNotListed' ELSE 'HasCar' END AS segment,
  count(*) AS rows, count(DISTINCT vendor_id) AS vendors FROM (SELECT f.vendor_id, f.vendor_name, f.vendor_phone_number, f.car_id, f.car_row_status, f.vehicle_number, f.car_brand_id, f.car_model_id,
  CAST(coalesce(h.listing_history_count, 0) AS BIGINT) AS listing_history_count,
  b.id AS listing_id, b.start_listing_date AS listing_start_date, b.end_listing_date AS listing_end_date,
  CASE WHEN b.id IS NOT NULL AND b.end_listing_date IS NOT NULL AND coalesce(f.car_row_status, 0) = 0 AND coalesce(b.row_status, 0) = 0 AND coalesce(b.is_cancelled, 0) = 0
  AND CAST(b.end_listing_date AS DATE) > DATE '2025-06-30' THEN 'Active' ELSE 'Inactive' END AS listing_status,
  s.id AS subscription_id, s.start_date AS subscription_start_date, s.end_date AS subscription_end_date, s.amount AS subscription_amount,
  s.status AS subscription_status_value,
  CASE WHEN s.id IS NOT NULL AND s.end_date IS NOT NULL AND coalesce(s.row_status, 0) = 0 AND coalesce(upper(rtrim(s.status)) <> 'INACTIVE', true)
  AND CAST(s.end_date AS DATE) >= DATE '2025-06-30' THEN 'Active' ELSE 'Inactive' END AS subscription_date_status
FROM (SELECT u.id AS vendor_id, coalesce(u.name, 'Vendor #' || CAST(u.id AS VARCHAR)) AS vendor_name, u.name AS raw_name,
       u.phone_number AS vendor_phone_number, c.id AS car_id, c.row_status AS car_row_status, c.vehicle_number,
       c.car_brand_id, c.car_model_id
FROM users u JOIN user_roles r ON r.user_id = u.id AND r.role_id = 2 AND coalesce(r.row_status, 0) = 0
LEFT JOIN vendor_cars c ON c.vendor_id = u.id
WHERE coalesce(u.row_status, 0) = 0) f
LEFT JOIN (SELECT vendor_car_id, count(*) AS listing_history_count FROM vendor_car_listings GROUP BY 1) h ON h.vendor_car_id = f.car_id
LEFT JOIN (SELECT vendor_car_id, id, start_listing_date, end_listing_date, is_cancelled, created_on, row_status FROM vendor_car_listings
 WHERE vendor_car_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY vendor_car_id ORDER BY
   CASE WHEN coalesce(row_status, 0) = 0 AND coalesce(is_cancelled, 0) = 0 AND end_listing_date IS NOT NULL
             AND CAST(end_listing_date AS DATE) > DATE '2025-06-30' THEN 1 ELSE 0 END DESC,
   CASE WHEN start_listing_date IS NOT NULL OR end_listing_date IS NOT NULL THEN 1 ELSE 0 END DESC,
   coalesce(end_listing_date, start_listing_date, created_on) DESC NULLS LAST, id DESC) = 1) b ON b.vendor_car_id = f.car_id
LEFT JOIN (SELECT vendor_id, id, status, amount, start_date, end_date, row_status FROM subscriptions WHERE vendor_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY end_date DESC NULLS LAST, id DESC) = 1) s ON s.vendor_id = f.vendor_id) v GROUP BY 1
