-- Cleaned accounts, every base and change image kept.
SELECT
    account_id,
    trim(account_name, ' ') AS account_name,
    array_to_string(list_transform(string_split(lower(trim(industry, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS industry,
    array_to_string(list_transform(string_split(lower(trim(account_tier, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS account_tier,
    trim(region, ' ') AS region,
    upper(trim(country_code, ' ')) AS country_code,
    CASE WHEN annual_revenue_usd > 0 THEN annual_revenue_usd END AS annual_revenue_usd,
    CASE WHEN employee_count > 0 THEN employee_count END AS employee_count,
    primary_trade_lane, owner_user_id,
    upper(is_active) IS NOT DISTINCT FROM 'TRUE' AS is_active,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS created_date,
    CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_modified_date, '%Y-%m-%d')::DATE END AS last_modified_date,
    _extracted_at, _source_file
FROM accounts
