-- Cases and cases whose resolution took longer than the priority's SLA target.
WITH c AS (
    SELECT
        array_to_string(list_transform(string_split(lower(trim(priority, ' ')), ' '),
                                       lambda w: upper(w[1]) || w[2:]), ' ') AS priority,
        CASE WHEN resolution_days >= 0 THEN resolution_days END AS days
    FROM cases
)
SELECT count(*) AS total_cases,
       count(*) FILTER (WHERE days > CASE priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 3
                                                   WHEN 'Medium' THEN 7 WHEN 'Low' THEN 14
                                                   ELSE 7 END) AS breached_cases
FROM c
