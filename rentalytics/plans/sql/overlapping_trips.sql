-- overlapping_trips: every two trips of one customer, compared with each other.
WITH trips AS (
  SELECT * FROM car_bookings b WHERE user_id IS NOT NULL AND start_date_time < end_date_time AND coalesce(lower(status), '') NOT LIKE '%cancel%'
    AND EXISTS (SELECT 1 FROM payment p WHERE p.booking_id = b.id AND p.row_status = 0 AND upper(rtrim(p.status)) = 'SUCCESS'))
SELECT a.user_id, a.id AS first_booking_id, b.id AS second_booking_id,
  greatest(a.start_date_time, b.start_date_time) AS overlap_start, least(a.end_date_time, b.end_date_time) AS overlap_end
FROM trips a JOIN trips b ON a.user_id = b.user_id AND a.id < b.id AND a.start_date_time < b.end_date_time AND b.start_date_time < a.end_date_time
