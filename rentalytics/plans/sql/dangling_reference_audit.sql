-- dangling_reference_audit: rows of each reference whose value its target lacks.
SELECT 'user_roles.user_id' AS reference, count(*) AS row_count, count(*) - count(user_id) AS null_rows,
  count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling_ids
FROM user_roles x
UNION ALL
SELECT 'deleted_accounts.user_id' AS reference, count(*) AS row_count, count(*) - count(user_id) AS null_rows,
  count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling_ids
FROM deleted_accounts x
UNION ALL
SELECT 'car_bookings.user_id' AS reference, count(*) AS row_count, count(*) - count(user_id) AS null_rows,
  count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling_ids
FROM car_bookings x
UNION ALL
SELECT 'payment.vendor_id' AS reference, count(*) AS row_count, count(*) - count(vendor_id) AS null_rows,
  count(vendor_id) FILTER (vendor_id NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT vendor_id) FILTER (vendor_id NOT IN (SELECT id FROM users)) AS dangling_ids
FROM (SELECT DISTINCT * FROM payment) x
UNION ALL
SELECT 'payment.booking_id' AS reference, count(*) AS row_count, count(*) - count(booking_id) AS null_rows,
  count(booking_id) FILTER (booking_id NOT IN (SELECT id FROM car_bookings)) AS dangling_rows, count(DISTINCT booking_id) FILTER (booking_id NOT IN (SELECT id FROM car_bookings)) AS dangling_ids
FROM (SELECT DISTINCT * FROM payment) x
UNION ALL
SELECT 'payment.gateway_order_id' AS reference, count(*) AS row_count, count(*) - count(gateway_order_id) AS null_rows,
  count(gateway_order_id) FILTER (gateway_order_id NOT IN (SELECT order_id FROM gateway_responses)) AS dangling_rows, count(DISTINCT gateway_order_id) FILTER (gateway_order_id NOT IN (SELECT order_id FROM gateway_responses)) AS dangling_ids
FROM (SELECT DISTINCT * FROM payment) x
UNION ALL
SELECT 'payment_tracker.payto' AS reference, count(*) AS row_count, count(*) - count(payto) AS null_rows,
  count(payto) FILTER (payto NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT payto) FILTER (payto NOT IN (SELECT id FROM users)) AS dangling_ids
FROM payment_tracker x
UNION ALL
SELECT 'payment_tracker.car_booking_id' AS reference, count(*) AS row_count, count(*) - count(car_booking_id) AS null_rows,
  count(car_booking_id) FILTER (car_booking_id NOT IN (SELECT id FROM car_bookings)) AS dangling_rows, count(DISTINCT car_booking_id) FILTER (car_booking_id NOT IN (SELECT id FROM car_bookings)) AS dangling_ids
FROM payment_tracker x
UNION ALL
SELECT 'payment_tracker.payment_id' AS reference, count(*) AS row_count, count(*) - count(payment_id) AS null_rows,
  count(payment_id) FILTER (payment_id NOT IN (SELECT id FROM payment)) AS dangling_rows, count(DISTINCT payment_id) FILTER (payment_id NOT IN (SELECT id FROM payment)) AS dangling_ids
FROM payment_tracker x
UNION ALL
SELECT 'subscriptions.vendor_id' AS reference, count(*) AS row_count, count(*) - count(vendor_id) AS null_rows,
  count(vendor_id) FILTER (vendor_id NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT vendor_id) FILTER (vendor_id NOT IN (SELECT id FROM users)) AS dangling_ids
FROM subscriptions x
UNION ALL
SELECT 'vendor_cars.vendor_id' AS reference, count(*) AS row_count, count(*) - count(vendor_id) AS null_rows,
  count(vendor_id) FILTER (vendor_id NOT IN (SELECT id FROM users)) AS dangling_rows, count(DISTINCT vendor_id) FILTER (vendor_id NOT IN (SELECT id FROM users)) AS dangling_ids
FROM vendor_cars x
UNION ALL
SELECT 'vendor_cars.car_brand_id' AS reference, count(*) AS row_count, count(*) - count(car_brand_id) AS null_rows,
  count(car_brand_id) FILTER (car_brand_id NOT IN (SELECT id FROM car_brands)) AS dangling_rows, count(DISTINCT car_brand_id) FILTER (car_brand_id NOT IN (SELECT id FROM car_brands)) AS dangling_ids
FROM vendor_cars x
UNION ALL
SELECT 'vendor_cars.car_model_id' AS reference, count(*) AS row_count, count(*) - count(car_model_id) AS null_rows,
  count(car_model_id) FILTER (car_model_id NOT IN (SELECT id FROM car_models)) AS dangling_rows, count(DISTINCT car_model_id) FILTER (car_model_id NOT IN (SELECT id FROM car_models)) AS dangling_ids
FROM vendor_cars x
UNION ALL
SELECT 'vendor_car_listings.vendor_car_id' AS reference, count(*) AS row_count, count(*) - count(vendor_car_id) AS null_rows,
  count(vendor_car_id) FILTER (vendor_car_id NOT IN (SELECT id FROM vendor_cars)) AS dangling_rows, count(DISTINCT vendor_car_id) FILTER (vendor_car_id NOT IN (SELECT id FROM vendor_cars)) AS dangling_ids
FROM vendor_car_listings x
UNION ALL
SELECT 'pause_listings.vendor_car_id' AS reference, count(*) AS row_count, count(*) - count(vendor_car_id) AS null_rows,
  count(vendor_car_id) FILTER (vendor_car_id NOT IN (SELECT id FROM vendor_cars)) AS dangling_rows, count(DISTINCT vendor_car_id) FILTER (vendor_car_id NOT IN (SELECT id FROM vendor_cars)) AS dangling_ids
FROM pause_listings x
UNION ALL
SELECT 'pause_listings.listing_id' AS reference, count(*) AS row_count, count(*) - count(listing_id) AS null_rows,
  count(listing_id) FILTER (listing_id NOT IN (SELECT id FROM vendor_car_listings)) AS dangling_rows, count(DISTINCT listing_id) FILTER (listing_id NOT IN (SELECT id FROM vendor_car_listings)) AS dangling_ids
FROM pause_listings x
