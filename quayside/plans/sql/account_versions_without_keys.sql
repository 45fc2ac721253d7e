-- Type-2 account history: every cleaned account row is a version, ordered per account by
-- change date (undated first) and then by the MD5 of the whole cleaned row.
WITH ca AS (
    SELECT
        account_id,
        trim(account_name, ' ') AS account_name,
        array_to_string(list_transform(string_split(lower(trim(industry, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS industry,
        array_to_string(list_transform(string_split(lower(trim(account_tier, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS account_tier,
        trim(region, ' ') AS region,
        upper(trim(country_code, ' ')) AS country_code,
        CASE WHEN annual_revenue_usd > 0 THEN annual_revenue_usd END AS annual_revenue_usd,
        CASE WHEN employee_count > 0 THEN employee_count END AS employee_count,
        primary_trade_lane, owner_user_id,
        upper(is_active) IS NOT DISTINCT FROM 'TRUE' AS is_active,
        CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS created_date,
        CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_modified_date, '%Y-%m-%d')::DATE END AS last_modified_date,
        _extracted_at, _source_file
    FROM accounts
),
ident AS (
    SELECT *,
        md5(concat_ws(chr(31),
            coalesce(account_id, '␀'), coalesce(account_name, '␀'), coalesce(industry, '␀'),
            coalesce(account_tier, '␀'), coalesce(region, '␀'), coalesce(country_code, '␀'),
            coalesce(CAST(annual_revenue_usd AS VARCHAR), '␀'),
            coalesce(CAST(employee_count AS VARCHAR), '␀'),
            coalesce(primary_trade_lane, '␀'), coalesce(owner_user_id, '␀'),
            CAST(is_active AS VARCHAR),
            coalesce(CAST(created_date AS VARCHAR), '␀'),
            coalesce(CAST(last_modified_date AS VARCHAR), '␀'),
            coalesce(_extracted_at, '␀'), coalesce(_source_file, '␀'))) AS row_identity
    FROM ca
)
SELECT
    account_id, account_tier, region, country_code, is_active, account_name, industry,
    annual_revenue_usd, employee_count, primary_trade_lane, owner_user_id,
    last_modified_date AS valid_from,
    lead(last_modified_date) OVER w - 1 AS valid_to,
    lead(1) OVER w IS NULL AS is_current,
    md5(concat_ws('||', coalesce(account_tier, ''), coalesce(region, ''),
                  coalesce(country_code, ''), CAST(is_active AS VARCHAR))) AS row_hash,
    CAST(row_number() OVER w AS INTEGER) AS version_number
FROM ident
WINDOW w AS (PARTITION BY account_id ORDER BY last_modified_date ASC NULLS FIRST, row_identity)
