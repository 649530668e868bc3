-- booking_status_domain: stated directly in SQL for its example parameters.
SELECT DISTINCT booking_status FROM (
  SELECT booking_status FROM ({payout_ledger}) l WHERE booking_status <> ''
  UNION ALL SELECT unnest(['Ongoing', 'Cancelled', 'Complete successfully', 'Cancelled by user', 'Booking Confirmed'])) s
