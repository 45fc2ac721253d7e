-- Rows per entity and landing file, with the entity's number of landing files.
WITH f AS (
    SELECT 'users' AS entity, _source_file AS source_file, count(*) AS rows FROM users GROUP BY 2
    UNION ALL SELECT 'ports', _source_file, count(*) FROM ports GROUP BY 2
    UNION ALL SELECT 'vessels', _source_file, count(*) FROM vessels GROUP BY 2
    UNION ALL SELECT 'accounts', _source_file, count(*) FROM accounts GROUP BY 2
    UNION ALL SELECT 'contacts', _source_file, count(*) FROM contacts GROUP BY 2
    UNION ALL SELECT 'contracts', _source_file, count(*) FROM contracts GROUP BY 2
    UNION ALL SELECT 'bookings', _source_file, count(*) FROM bookings GROUP BY 2
    UNION ALL SELECT 'cargo_events', _source_file, count(*) FROM cargo_events GROUP BY 2
    UNION ALL SELECT 'cases', _source_file, count(*) FROM cases GROUP BY 2
)
SELECT entity, source_file, rows,
       count(source_file) OVER (PARTITION BY entity) AS files_for_entity,
       entity IN ('ports', 'vessels', 'accounts') AS expects_changes
FROM f
