-- One row per account with its current version's attributes, booking activity and cases.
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
),
cur AS (
    SELECT * FROM (
        SELECT *, lead(1) OVER (PARTITION BY account_id
                                ORDER BY last_modified_date ASC NULLS FIRST, row_identity) IS NULL AS is_current
        FROM ident
    ) WHERE is_current
),
b AS (
    SELECT account_id,
        count(DISTINCT booking_id) AS bookings,
        CAST(sum(CASE WHEN total_revenue_usd >= 0 THEN total_revenue_usd END) AS DECIMAL(22, 2)) AS revenue,
        CAST(sum(abs(teu_count)) AS BIGINT) AS teu,
        min(d) AS first_booking, max(d) AS last_booking
    FROM (
        SELECT *,
            array_to_string(list_transform(string_split(lower(trim(booking_status, ' ')), ' '),
                                           lambda w: upper(w[1]) || w[2:]), ' ') AS status,
            CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN CAST(try_strptime(booking_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS d
        FROM bookings
    )
    WHERE status IS NOT NULL AND status <> 'Cancelled'
    GROUP BY account_id
),
c AS (
    SELECT account_id,
        count(DISTINCT case_id) AS cases,
        count(DISTINCT case_id) FILTER (WHERE status NOT IN ('Resolved', 'Closed')) AS open_cases,
        avg(CASE WHEN customer_rating BETWEEN 1 AND 5 THEN customer_rating END) AS avg_rating
    FROM (
        SELECT *,
            array_to_string(list_transform(string_split(lower(trim(status, ' ')), ' '),
                                           lambda w: upper(w[1]) || w[2:]), ' ') AS clean_status
        FROM cases
    ) x (case_id, case_number, account_id, contact_id, booking_id, subject, category, priority,
         raw_status, owner_user_id, created_date, resolved_date, resolution_days, customer_rating,
         _extracted_at, _source_file, status)
    GROUP BY account_id
)
SELECT
    cur.account_id, cur.account_tier, cur.region,
    CASE WHEN cur.annual_revenue_usd >= 100000000 THEN 'Enterprise'
         WHEN cur.annual_revenue_usd >= 10000000 THEN 'Large'
         WHEN cur.annual_revenue_usd >= 1000000 THEN 'Mid-Market'
         ELSE 'SMB' END AS revenue_band,
    coalesce(b.bookings, 0) AS bookings, b.revenue, b.teu, b.first_booking, b.last_booking,
    coalesce(c.cases, 0) AS cases, coalesce(c.open_cases, 0) AS open_cases, c.avg_rating
FROM cur
LEFT JOIN b ON b.account_id = cur.account_id
LEFT JOIN c ON c.account_id = cur.account_id
