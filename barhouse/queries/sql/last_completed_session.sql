SELECT run_id, run_ts, local_time::DATE AS local_date,
    max(day) FILTER (
        isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM market_holidays)
        AND day + TIME '16:00' <= local_time
    ) AS target_date
FROM (
    SELECT *, timezone('America/New_York', run_ts) AS local_time,
        local_time::DATE - unnest(range(8))::INT AS day
    FROM load_runs
)
GROUP BY run_id, run_ts, local_date
