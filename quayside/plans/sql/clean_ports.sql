-- Cleaned ports, every base and change image kept.
SELECT
    port_id,
    upper(trim(port_code, ' ')) AS port_code,
    port_name,
    upper(trim(country_code, ' ')) AS country_code,
    trim(region, ' ') AS region,
    array_to_string(list_transform(string_split(lower(trim(port_type, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS port_type,
    CASE WHEN annual_capacity_teu > 0 THEN annual_capacity_teu END AS annual_capacity_teu,
    upper(is_active) IS NOT DISTINCT FROM 'TRUE' AS is_active,
    CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_updated, '%Y-%m-%d')::DATE END AS last_updated,
    _extracted_at, _source_file
FROM ports
