-- Cleaned service cases, one row per raw row.
SELECT
    case_id, case_number, account_id, contact_id, booking_id, subject,
    array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS category,
    array_to_string(list_transform(string_split(lower(trim(priority, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS priority,
    array_to_string(list_transform(string_split(lower(trim(status, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS status,
    owner_user_id,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS created_date,
    CASE WHEN regexp_full_match(resolved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(resolved_date, '%Y-%m-%d')::DATE END AS resolved_date,
    CASE WHEN resolution_days >= 0 THEN resolution_days END AS resolution_days,
    CASE WHEN customer_rating BETWEEN 1 AND 5 THEN customer_rating END AS customer_rating,
    _extracted_at, _source_file
FROM cases
