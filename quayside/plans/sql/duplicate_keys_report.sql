-- Natural keys occurring in more than one raw row, with their distinct full-row images.
SELECT 'bookings' AS table_name, booking_id AS key_value, count(*) AS occurrences,
       count(DISTINCT b) AS distinct_images
FROM bookings b GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'cargo_events', event_id, count(*), count(DISTINCT e)
FROM cargo_events e GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'cases', case_id, count(*), count(DISTINCT c)
FROM cases c GROUP BY case_id HAVING count(*) > 1
