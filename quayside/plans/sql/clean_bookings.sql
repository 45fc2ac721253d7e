-- Cleaned bookings, one row per raw row: typed dates, repaired TEU and revenue, flags.
WITH b AS (
    SELECT *,
        CASE WHEN regexp_full_match(etd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(etd, '%Y-%m-%d')::DATE END AS etd_d,
        CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(eta, '%Y-%m-%d')::DATE END AS eta_d,
        CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN try_strptime(booking_date, '%Y-%m-%dT%H:%M:%SZ') END AS booked
    FROM bookings
)
SELECT
    booking_id, booking_reference, account_id, contact_id, contract_id, vessel_id,
    origin_port_id, destination_port_id,
    coalesce(array_to_string(list_transform(string_split(lower(trim(cargo_type, ' ')), ' '),
                                            lambda w: upper(w[1]) || w[2:]), ' '), 'Unknown') AS cargo_type,
    upper(trim(container_size, ' ')) AS container_size,
    CAST(abs(teu_count) AS INTEGER) AS teu_count,
    coalesce(teu_count < 0, false) AS teu_count_is_corrected,
    array_to_string(list_transform(string_split(lower(trim(booking_status, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS booking_status,
    freight_rate_usd,
    CASE WHEN total_revenue_usd >= 0 THEN total_revenue_usd END AS total_revenue_usd,
    booked AS booking_date,
    etd_d AS etd,
    eta_d AS eta,
    CASE WHEN regexp_full_match(actual_departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(actual_departure, '%Y-%m-%d')::DATE END AS actual_departure,
    CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(actual_arrival, '%Y-%m-%d')::DATE END AS actual_arrival,
    coalesce(eta_d <= etd_d, false) AS has_invalid_dates,
    owner_user_id,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS created_date,
    CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(last_modified_date, '%Y-%m-%d')::DATE END AS last_modified_date,
    CAST(year(booked) AS INTEGER) AS booking_year,
    CAST(month(booked) AS INTEGER) AS booking_month,
    _extracted_at, _source_file
FROM b
