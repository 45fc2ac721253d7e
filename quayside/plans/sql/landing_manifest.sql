-- Presence, rows and landing files of the nine expected entities.
SELECT 'users' AS entity, count(*) > 0 AS is_present, count(*) AS row_count,
       count(DISTINCT _source_file) AS file_count FROM users
UNION ALL SELECT 'ports', count(*) > 0, count(*), count(DISTINCT _source_file) FROM ports
UNION ALL SELECT 'vessels', count(*) > 0, count(*), count(DISTINCT _source_file) FROM vessels
UNION ALL SELECT 'accounts', count(*) > 0, count(*), count(DISTINCT _source_file) FROM accounts
UNION ALL SELECT 'contacts', count(*) > 0, count(*), count(DISTINCT _source_file) FROM contacts
UNION ALL SELECT 'contracts', count(*) > 0, count(*), count(DISTINCT _source_file) FROM contracts
UNION ALL SELECT 'bookings', count(*) > 0, count(*), count(DISTINCT _source_file) FROM bookings
UNION ALL SELECT 'cargo_events', count(*) > 0, count(*), count(DISTINCT _source_file) FROM cargo_events
UNION ALL SELECT 'cases', count(*) > 0, count(*), count(DISTINCT _source_file) FROM cases
