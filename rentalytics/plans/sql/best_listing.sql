-- best_listing: stated directly in SQL for its example parameters.
SELECT * FROM (SELECT vendor_car_id, id, start_listing_date, end_listing_date, is_cancelled, created_on, row_status FROM vendor_car_listings
 WHERE vendor_car_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY vendor_car_id ORDER BY
   CASE WHEN coalesce(row_status, 0) = 0 AND coalesce(is_cancelled, 0) = 0 AND end_listing_date IS NOT NULL
             AND CAST(end_listing_date AS DATE) > DATE '2025-06-30' THEN 1 ELSE 0 END DESC,
   CASE WHEN start_listing_date IS NOT NULL OR end_listing_date IS NOT NULL THEN 1 ELSE 0 END DESC,
   coalesce(end_listing_date, start_listing_date, created_on) DESC NULLS LAST, id DESC) = 1) b
