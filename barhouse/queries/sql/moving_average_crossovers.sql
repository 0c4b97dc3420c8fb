SELECT * FROM (
    SELECT ticker, trade_date, if(ma_10 > ma_50, 'up', 'down') AS direction, close, ma_10, ma_50
    FROM ($stock_daily_metrics)
    QUALIFY count(*) OVER (PARTITION BY ticker ORDER BY trade_date) >= 50
        AND abs(ma_10 - ma_50) > 1e-9 * abs(ma_50)
)
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)
