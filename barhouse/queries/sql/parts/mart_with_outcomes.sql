SELECT * FROM ($mart_stock_features) JOIN (
    SELECT ticker, trade_date,
        lead(close, 5) OVER w / nullif(close, 0) - 1 AS forward_5d,
        lead(close, 20) OVER w / nullif(close, 0) - 1 AS forward_20d
    FROM ($current_bars)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
) USING (ticker, trade_date)
