-- Revenue by account tier held at booking time and booking month, written
-- independently in DuckDB SQL over the raw extracts (views named after the
-- entities). Used by the test suite to check the Spark job.
WITH ca AS (
    SELECT
        account_id,
        array_to_string(list_transform(string_split(lower(trim(account_tier, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS tier,
        CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_modified_date, '%Y-%m-%d')::DATE END AS changed_at,
        account_name, industry, account_region, country_code, annual_revenue_usd, employee_count,
        primary_trade_lane, owner_user_id, is_active, created_date, _extracted_at, _source_file
    FROM (
        SELECT *, region AS account_region FROM accounts
    )
),
ident AS (
    SELECT account_id, tier, changed_at,
        md5(concat_ws(chr(31),
            coalesce(account_id, '␀'),
            coalesce(trim(account_name, ' '), '␀'),
            coalesce(array_to_string(list_transform(string_split(lower(trim(industry, ' ')), ' '),
                                                    lambda w: upper(w[1]) || w[2:]), ' '), '␀'),
            coalesce(tier, '␀'),
            coalesce(trim(account_region, ' '), '␀'),
            coalesce(upper(trim(country_code, ' ')), '␀'),
            coalesce(CAST(CASE WHEN annual_revenue_usd > 0 THEN annual_revenue_usd END AS VARCHAR), '␀'),
            coalesce(CAST(CASE WHEN employee_count > 0 THEN employee_count END AS VARCHAR), '␀'),
            coalesce(primary_trade_lane, '␀'),
            coalesce(owner_user_id, '␀'),
            CASE WHEN upper(is_active) = 'TRUE' THEN 'true' ELSE 'false' END,
            coalesce(CAST(CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS VARCHAR), '␀'),
            coalesce(CAST(changed_at AS VARCHAR), '␀'),
            coalesce(_extracted_at, '␀'),
            coalesce(_source_file, '␀'))) AS row_identity
    FROM ca
),
versions AS (
    SELECT account_id, tier, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY account_id
                               ORDER BY changed_at ASC NULLS FIRST, row_identity) - 1 AS valid_to
    FROM ident
),
ranges AS (
    SELECT account_id, tier, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to
    FROM versions
    WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)
),
b AS (
    SELECT
        booking_id,
        array_to_string(list_transform(string_split(lower(trim(booking_status, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS status,
        account_id,
        CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN CAST(try_strptime(booking_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS d,
        abs(teu_count) AS teu,
        CASE WHEN total_revenue_usd >= 0 THEN total_revenue_usd END AS revenue,
        CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(eta, '%Y-%m-%d')::DATE END AS eta_d,
        CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(actual_arrival, '%Y-%m-%d')::DATE END AS arr_d
    FROM bookings
),
j AS (
    SELECT b.*, r.tier,
        CASE WHEN b.d BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN b.d END AS cal_d
    FROM b LEFT JOIN ranges r
      ON r.account_id = b.account_id AND b.d BETWEEN r.valid_from AND r.valid_to
    WHERE b.status IS NOT NULL AND b.status <> 'Cancelled'
)
SELECT
    tier AS account_tier,
    strftime(cal_d, '%b %Y') AS month_year_label,
    CAST(year(cal_d) AS INTEGER) AS year,
    CAST(month(cal_d) AS INTEGER) AS month,
    CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue,
    CAST(sum(teu) AS BIGINT) AS total_teu,
    count(DISTINCT booking_id) AS booking_count,
    avg(date_diff('day', eta_d, arr_d)) AS avg_delay_days
FROM j
GROUP BY ALL
ORDER BY year NULLS FIRST, month NULLS FIRST, account_tier NULLS FIRST
