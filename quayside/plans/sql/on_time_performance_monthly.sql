-- Monthly arrival punctuality by month of actual arrival, over rows with a known delay.
WITH b AS (
    SELECT
        booking_id,
        CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(eta, '%Y-%m-%d')::DATE END AS eta_d,
        CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(actual_arrival, '%Y-%m-%d')::DATE END AS arr_d
    FROM bookings
),
d AS (
    SELECT *, date_diff('day', eta_d, arr_d) AS delay FROM b WHERE eta_d IS NOT NULL AND arr_d IS NOT NULL
)
SELECT
    CAST(year(arr_d) AS INTEGER) AS arrival_year,
    CAST(month(arr_d) AS INTEGER) AS arrival_month,
    count(DISTINCT booking_id) AS arrivals,
    count(*) AS arrival_rows,
    count(*) FILTER (WHERE delay > 0) AS delayed_rows,
    CAST(round(CAST(count(*) FILTER (WHERE delay <= 0) AS DECIMAL(38, 10)) * 100
               / nullif(count(*), 0), 2) AS DOUBLE) AS on_time_pct,
    avg(delay) AS avg_delay_days,
    CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d
GROUP BY ALL
ORDER BY arrival_year, arrival_month
