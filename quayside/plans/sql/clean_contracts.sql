-- Cleaned contracts, one row per raw row; end dates not after the start are voided.
WITH c AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
    FROM contracts
)
SELECT
    contract_id, account_id, contract_name,
    array_to_string(list_transform(string_split(lower(trim(contract_type, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS contract_type,
    array_to_string(list_transform(string_split(lower(trim(rate_tier, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS rate_tier,
    origin_region, destination_region,
    array_to_string(list_transform(string_split(lower(trim(cargo_type, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS cargo_type,
    CASE WHEN volume_commitment_teu > 0 THEN volume_commitment_teu END AS volume_commitment_teu,
    CASE WHEN rate_per_teu_usd > 0 THEN rate_per_teu_usd END AS rate_per_teu_usd,
    CASE WHEN contract_value_usd > 0 THEN contract_value_usd END AS contract_value_usd,
    s AS start_date,
    CASE WHEN e <= s THEN NULL ELSE e END AS end_date,
    array_to_string(list_transform(string_split(lower(trim(status, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS status,
    owner_user_id,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(created_date, '%Y-%m-%d')::DATE END AS created_date,
    _extracted_at, _source_file
FROM c
