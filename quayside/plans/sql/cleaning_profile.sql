-- What booking cleaning did: unknown cargo, corrected TEU, schedules whose ETA is not after ETD.
WITH b AS (
    SELECT
        coalesce(array_to_string(list_transform(string_split(lower(trim(cargo_type, ' ')), ' '),
                                                lambda w: upper(w[1]) || w[2:]), ' '), 'Unknown') AS cargo,
        coalesce(teu_count < 0, false) AS corrected,
        CASE WHEN regexp_full_match(etd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(etd, '%Y-%m-%d')::DATE END AS etd_d,
        CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(eta, '%Y-%m-%d')::DATE END AS eta_d
    FROM bookings
)
SELECT
    count(*) AS total_rows,
    count(*) FILTER (WHERE cargo = 'Unknown') AS unknown_cargo,
    count(*) FILTER (WHERE corrected) AS corrected_teu,
    count(*) FILTER (WHERE coalesce(eta_d <= etd_d, false)) AS invalid_dates
FROM b
