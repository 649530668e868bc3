-- subscription_kpis: stated directly in SQL for its example parameters.
SELECT count(*) AS total_subscriptions, count(*) FILTER (WHERE contains(lower(status), 'active')) AS active_subscriptions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount FROM (SELECT s.id, s.vendor_id, coalesce(u.name, 'Vendor #' || CAST(s.vendor_id AS VARCHAR), 'Unknown vendor') AS vendor_name,
       coalesce(s.status, 'Unknown') AS status, coalesce(s.amount, 0) AS amount, s.start_date, s.end_date, s.created_on
FROM (SELECT * FROM subscriptions WHERE row_status = 0 AND (status IS NULL OR lower(status) <> 'pending')) s LEFT JOIN users u ON u.id = s.vendor_id) l
