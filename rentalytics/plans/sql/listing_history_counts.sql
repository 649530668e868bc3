-- listing_history_counts: stated directly in SQL for its example parameters.
SELECT vendor_car_id, count(*) AS listing_history_count FROM vendor_car_listings WHERE vendor_car_id IS NOT NULL GROUP BY 1
