-- Cleaned vessels (build years checked against 2025), every image kept.
SELECT
    vessel_id, imo_number,
    trim(vessel_name, ' ') AS vessel_name,
    array_to_string(list_transform(string_split(lower(trim(vessel_type, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS vessel_type,
    upper(trim(flag_country, ' ')) AS flag_country,
    trim(operator, ' ') AS operator,
    CASE WHEN capacity_teu > 0 THEN capacity_teu END AS capacity_teu,
    CASE WHEN year_built BETWEEN 1950 AND 2025 THEN year_built END AS year_built,
    upper(is_active) IS NOT DISTINCT FROM 'TRUE' AS is_active,
    home_port_code,
    CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_updated, '%Y-%m-%d')::DATE END AS last_updated,
    _extracted_at, _source_file
FROM vessels
