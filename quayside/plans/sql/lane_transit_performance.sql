-- Per origin and destination port: bookings, TEU, transit, delay and on-time share.
WITH b AS (
    SELECT
        booking_id, origin_port_id, destination_port_id,
        array_to_string(list_transform(string_split(lower(trim(booking_status, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS status,
        abs(teu_count) AS teu,
        CASE WHEN regexp_full_match(etd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(etd, '%Y-%m-%d')::DATE END AS etd_d,
        CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(eta, '%Y-%m-%d')::DATE END AS eta_d,
        CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(actual_arrival, '%Y-%m-%d')::DATE END AS arr_d
    FROM bookings
),
m AS (
    SELECT *, date_diff('day', etd_d, eta_d) AS transit, date_diff('day', eta_d, arr_d) AS delay
    FROM b WHERE status IS NOT NULL AND status <> 'Cancelled'
)
SELECT
    origin_port_id, destination_port_id,
    count(DISTINCT booking_id) AS bookings,
    CAST(sum(teu) AS BIGINT) AS teu,
    avg(transit) AS avg_transit_days,
    avg(delay) AS avg_delay_days,
    CAST(round(CAST(count(*) FILTER (WHERE delay <= 0) AS DECIMAL(38, 10)) * 100
               / nullif(count(delay), 0), 2) AS DOUBLE) AS on_time_pct
FROM m
GROUP BY ALL
