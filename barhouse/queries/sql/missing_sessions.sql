SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
    count(*) AS sessions_missing
FROM (
    SELECT *, session_number - count(*) OVER (PARTITION BY ticker ORDER BY trade_date) AS gap
    FROM ($absent_sessions)
)
GROUP BY ticker, gap
