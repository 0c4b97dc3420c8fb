WITH sessions AS (SELECT session_date AS trade_date, true AS open FROM ($trading_sessions))
SELECT trade_date, bool_or(open IS TRUE) AS is_session,
    coalesce(sum(copies), 0)::BIGINT AS stored_rows, count(ticker) AS tickers,
    count(*) FILTER (timezone('America/New_York', first_load)::DATE > trade_date) AS late_tickers
FROM sessions
FULL JOIN (
    SELECT ticker, trade_date, count(*) AS copies, min(run_ts) AS first_load
    FROM stock_prices GROUP BY ALL
) USING (trade_date)
GROUP BY trade_date
