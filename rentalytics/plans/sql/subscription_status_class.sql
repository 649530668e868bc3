-- subscription_status_class: stated directly in SQL for its example parameters.
WITH l AS (SELECT id, regexp_replace(status, '^\s+|\s+$', '', 'g') AS t FROM (SELECT s.id, s.vendor_id, coalesce(u.name, 'Vendor #' || CAST(s.vendor_id AS VARCHAR), 'Unknown vendor') AS vendor_name,
       coalesce(s.status, 'Unknown') AS status, coalesce(s.amount, 0) AS amount, s.start_date, s.end_date, s.created_on
FROM (SELECT * FROM subscriptions WHERE row_status = 0 AND (status IS NULL OR lower(status) <> 'pending')) s LEFT JOIN users u ON u.id = s.vendor_id) x),
m AS (SELECT id, CASE WHEN t IS NULL OR t = '' THEN 'Unknown' ELSE t END AS status_label FROM l)
SELECT id, status_label,
  CASE WHEN contains(lower(status_label), 'active') OR contains(lower(status_label), 'success') THEN 'success'
       WHEN contains(lower(status_label), 'pending') OR contains(lower(status_label), 'created') THEN 'pending'
       WHEN contains(lower(status_label), 'expired') OR contains(lower(status_label), 'cancel') OR contains(lower(status_label), 'fail') THEN 'danger'
       ELSE 'neutral' END AS status_class
FROM m
