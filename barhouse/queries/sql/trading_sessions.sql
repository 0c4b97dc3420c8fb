SELECT session_date
FROM (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
        AS session_date
    FROM stock_prices
)
WHERE isodow(session_date) < 6 AND session_date NOT IN (SELECT holiday_date FROM market_holidays)
