-- vendor_fleet: stated directly in SQL for its example parameters.
SELECT vendor_id, vendor_name, vendor_phone_number, car_id, car_row_status, vehicle_number, car_brand_id, car_model_id FROM (SELECT u.id AS vendor_id, coalesce(u.name, 'Vendor #' || CAST(u.id AS VARCHAR)) AS vendor_name, u.name AS raw_name,
       u.phone_number AS vendor_phone_number, c.id AS car_id, c.row_status AS car_row_status, c.vehicle_number,
       c.car_brand_id, c.car_model_id
FROM users u JOIN user_roles r ON r.user_id = u.id AND r.role_id = 2 AND coalesce(r.row_status, 0) = 0
LEFT JOIN vendor_cars c ON c.vendor_id = u.id
WHERE coalesce(u.row_status, 0) = 0) f
