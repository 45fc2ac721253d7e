-- Daily cargo event activity per port and event type over every cleaned event row.
WITH e AS (
    SELECT
        port_id, booking_id,
        CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                  AND try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
             THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS event_date,
        array_to_string(list_transform(string_split(lower(trim(event_type, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS event_type,
        CASE WHEN delay_hours < 0 THEN 0 ELSE delay_hours END AS delay
    FROM cargo_events
)
SELECT
    port_id, event_date, event_type,
    count(*) AS events,
    count(DISTINCT booking_id) AS bookings,
    count(*) FILTER (WHERE delay > 0) AS delay_events,
    CAST(sum(delay) AS BIGINT) AS delay_hours
FROM e
GROUP BY ALL
