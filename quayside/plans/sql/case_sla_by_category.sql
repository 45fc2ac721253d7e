-- Service performance per cleaned case category and priority.
WITH c AS (
    SELECT
        case_id,
        array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS category,
        array_to_string(list_transform(string_split(lower(trim(priority, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS priority,
        CASE WHEN resolution_days >= 0 THEN resolution_days END AS days,
        CASE WHEN customer_rating BETWEEN 1 AND 5 THEN customer_rating END AS rating
    FROM cases
),
s AS (
    SELECT *, coalesce(days > CASE priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 3
                                            WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14 ELSE 7 END,
                       false) AS breached
    FROM c
)
SELECT
    category, priority,
    count(*) AS cases,
    count(DISTINCT case_id) AS distinct_cases,
    count(days) AS resolved,
    count(*) FILTER (WHERE breached) AS breached,
    CAST(round(CAST(count(*) FILTER (WHERE breached) AS DECIMAL(38, 10)) * 100
               / nullif(count(days), 0), 2) AS DOUBLE) AS breach_pct,
    avg(days) AS avg_resolution_days,
    avg(rating) AS avg_rating
FROM s
GROUP BY ALL
