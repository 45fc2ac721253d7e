-- Per foreign-key column: distinct values with no parent row, rows holding them, NULL rows.
WITH rel AS (
    SELECT 'accounts' AS child_table, 'owner_user_id' AS child_column, 'users' AS parent_table, owner_user_id AS v FROM accounts
    UNION ALL SELECT 'contracts', 'owner_user_id', 'users', owner_user_id FROM contracts
    UNION ALL SELECT 'bookings', 'owner_user_id', 'users', owner_user_id FROM bookings
    UNION ALL SELECT 'cases', 'owner_user_id', 'users', owner_user_id FROM cases
    UNION ALL SELECT 'contacts', 'account_id', 'accounts', account_id FROM contacts
    UNION ALL SELECT 'contracts', 'account_id', 'accounts', account_id FROM contracts
    UNION ALL SELECT 'bookings', 'account_id', 'accounts', account_id FROM bookings
    UNION ALL SELECT 'cases', 'account_id', 'accounts', account_id FROM cases
    UNION ALL SELECT 'bookings', 'contact_id', 'contacts', contact_id FROM bookings
    UNION ALL SELECT 'cases', 'contact_id', 'contacts', contact_id FROM cases
    UNION ALL SELECT 'bookings', 'contract_id', 'contracts', contract_id FROM bookings
    UNION ALL SELECT 'bookings', 'vessel_id', 'vessels', vessel_id FROM bookings
    UNION ALL SELECT 'cargo_events', 'vessel_id', 'vessels', vessel_id FROM cargo_events
    UNION ALL SELECT 'bookings', 'origin_port_id', 'ports', origin_port_id FROM bookings
    UNION ALL SELECT 'bookings', 'destination_port_id', 'ports', destination_port_id FROM bookings
    UNION ALL SELECT 'cargo_events', 'port_id', 'ports', port_id FROM cargo_events
    UNION ALL SELECT 'cargo_events', 'booking_id', 'bookings', booking_id FROM cargo_events
    UNION ALL SELECT 'cases', 'booking_id', 'bookings', booking_id FROM cases
),
parents AS (
    SELECT DISTINCT 'users' AS parent_table, user_id AS v FROM users
    UNION SELECT DISTINCT 'accounts', account_id FROM accounts
    UNION SELECT DISTINCT 'contacts', contact_id FROM contacts
    UNION SELECT DISTINCT 'contracts', contract_id FROM contracts
    UNION SELECT DISTINCT 'vessels', vessel_id FROM vessels
    UNION SELECT DISTINCT 'ports', port_id FROM ports
    UNION SELECT DISTINCT 'bookings', booking_id FROM bookings
),
marked AS (
    SELECT rel.*, p.v IS NULL AND rel.v IS NOT NULL AS orphan
    FROM rel LEFT JOIN parents p ON p.parent_table = rel.parent_table AND p.v = rel.v
)
SELECT child_table, child_column, parent_table,
       count(DISTINCT v) FILTER (WHERE orphan) AS orphan_keys,
       count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(*) FILTER (WHERE v IS NULL) AS null_rows
FROM marked
GROUP BY ALL
ORDER BY child_table, child_column
