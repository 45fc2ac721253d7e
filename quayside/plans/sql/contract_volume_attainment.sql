-- TEU booked under each contract inside its validity window against its commitment.
WITH c AS (
    SELECT
        contract_id, account_id,
        CASE WHEN volume_commitment_teu > 0 THEN volume_commitment_teu END AS commit_teu,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e0
    FROM contracts
),
c2 AS (SELECT *, CASE WHEN e0 <= s THEN NULL ELSE e0 END AS e FROM c),
b AS (
    SELECT
        booking_id, contract_id, abs(teu_count) AS teu,
        array_to_string(list_transform(string_split(lower(trim(booking_status, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS status,
        CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN CAST(try_strptime(booking_date, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS d
    FROM bookings
),
q AS (
    SELECT c2.contract_id, b.booking_id, b.teu
    FROM c2 JOIN b ON b.contract_id = c2.contract_id
    WHERE b.status IS NOT NULL AND b.status <> 'Cancelled' AND c2.s IS NOT NULL AND b.d IS NOT NULL
      AND b.d >= c2.s AND (c2.e IS NULL OR b.d <= c2.e)
),
agg AS (
    SELECT contract_id, count(DISTINCT booking_id) AS bookings, CAST(sum(teu) AS BIGINT) AS booked_teu
    FROM q GROUP BY contract_id
)
SELECT
    c2.contract_id, c2.account_id, c2.commit_teu AS volume_commitment_teu,
    coalesce(agg.bookings, 0) AS bookings,
    coalesce(agg.booked_teu, 0) AS booked_teu,
    CAST(round(CAST(coalesce(agg.booked_teu, 0) AS DECIMAL(38, 10)) * 100
               / nullif(c2.commit_teu, 0), 2) AS DOUBLE) AS attainment_pct
FROM c2 LEFT JOIN agg ON agg.contract_id = c2.contract_id
