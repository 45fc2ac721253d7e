-- Planted raw booking defects, counted on the untouched extract.
SELECT
    count(*) AS total_rows,
    count(*) FILTER (WHERE cargo_type IS NULL) AS null_cargo_type,
    CAST(round(CAST(count(*) FILTER (WHERE cargo_type IS NULL) AS DECIMAL(38, 10)) * 100
               / nullif(count(*), 0), 2) AS DOUBLE) AS null_cargo_type_pct,
    count(*) FILTER (WHERE teu_count < 0) AS negative_teu,
    CAST(round(CAST(count(*) FILTER (WHERE teu_count < 0) AS DECIMAL(38, 10)) * 100
               / nullif(count(*), 0), 2) AS DOUBLE) AS negative_teu_pct,
    count(*) FILTER (WHERE booking_id IS NULL) AS null_booking_id,
    CAST(round(CAST(count(*) FILTER (WHERE booking_id IS NULL) AS DECIMAL(38, 10)) * 100
               / nullif(count(*), 0), 2) AS DOUBLE) AS null_booking_id_pct,
    count(*) FILTER (WHERE actual_departure IS NULL) AS null_actual_departure,
    CAST(round(CAST(count(*) FILTER (WHERE actual_departure IS NULL) AS DECIMAL(38, 10)) * 100
               / nullif(count(*), 0), 2) AS DOUBLE) AS null_actual_departure_pct
FROM bookings
