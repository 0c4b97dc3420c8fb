SELECT ticker, trade_date, session_number
FROM (
    SELECT ticker, session_date AS trade_date, session_number
    FROM (SELECT ticker, min(trade_date) AS a, max(trade_date) AS z FROM stock_prices GROUP BY ALL)
    JOIN (SELECT *, row_number() OVER (ORDER BY session_date) AS session_number
          FROM ($trading_sessions))
        ON session_date BETWEEN a AND z
)
ANTI JOIN stock_prices USING (ticker, trade_date)
