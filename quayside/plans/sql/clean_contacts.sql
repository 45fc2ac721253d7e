-- Cleaned contacts, one row per raw row.
SELECT
    contact_id, account_id,
    array_to_string(list_transform(string_split(lower(trim(first_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name,
    array_to_string(list_transform(string_split(lower(trim(last_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    phone,
    array_to_string(list_transform(string_split(lower(trim(job_title, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS job_title,
    array_to_string(list_transform(string_split(lower(trim(contact_type, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS contact_type,
    upper(is_active) IS NOT DISTINCT FROM 'TRUE' AS is_active,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS created_date,
    _extracted_at, _source_file
FROM contacts
