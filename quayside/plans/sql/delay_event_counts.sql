-- Cargo events and events with a positive (repaired) delay.
SELECT count(*) AS total_events, count(*) FILTER (WHERE delay_hours > 0) AS delay_events
FROM cargo_events
