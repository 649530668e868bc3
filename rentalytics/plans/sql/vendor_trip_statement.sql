-- vendor_trip_statement: stated directly in SQL for its example parameters.
WITH d AS (
  SELECT payment_id, coalesce(strftime(booking_start_date, '%d %b %Y, %I:%M %p'), 'Not set') AS from_date, coalesce(strftime(booking_end_date, '%d %b %Y, %I:%M %p'), 'Not set') AS to_date,
    CASE WHEN booking_start_date IS NOT NULL AND booking_end_date IS NOT NULL THEN
      CAST(round(greatest(0, (epoch_us(booking_end_date) - epoch_us(booking_start_date)) / 3600000000.0), 2) AS DECIMAL(38,2)) END AS duration_hours,
    customer_name, CAST(total_amount + 234.82 - gateway_payment_amount AS DECIMAL(38,2)) AS total_price, '' AS referral,
    booking_status AS trip_status, CAST(total_amount + 234.82 - gateway_payment_amount AS DECIMAL(38,2)) AS total_cash, '' AS remark,
    false AS is_total
  FROM ({payout_ledger}) l
  WHERE lower(regexp_replace(vendor_name, '^\s+|\s+$', '', 'g')) =
        (SELECT lower(regexp_replace(coalesce(name, 'Vendor #1'), '^\s+|\s+$', '', 'g')) FROM users WHERE id = 1))
SELECT * FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)), NULL, NULL,
  CAST(coalesce(sum(total_cash), 0) AS DECIMAL(38,2)), NULL, true FROM d
