-- Cleaned cargo events, one row per raw row, with the UTC event date.
WITH e AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM cargo_events
)
SELECT
    event_id, booking_id, vessel_id, port_id,
    array_to_string(list_transform(string_split(lower(trim(event_type, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS event_type,
    ts AS event_timestamp,
    CASE WHEN location_lat BETWEEN -90 AND 90 THEN location_lat END AS location_lat,
    CASE WHEN location_lon BETWEEN -180 AND 180 THEN location_lon END AS location_lon,
    CASE WHEN delay_hours < 0 THEN 0 ELSE delay_hours END AS delay_hours,
    notes,
    CAST(ts AS DATE) AS event_date,
    _extracted_at, _source_file
FROM e
