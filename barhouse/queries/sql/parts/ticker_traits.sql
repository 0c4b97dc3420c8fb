SELECT ticker, median(abs(daily_return)) AS typical_move,
    count(*) FILTER (daily_return > 0) / count(daily_return) AS up_share,
    ln(avg(volume)) AS log_volume
FROM ($stock_daily_metrics) JOIN ($current_bars) USING (ticker, trade_date)
GROUP BY ticker
HAVING count(daily_return) >= 50 AND avg(volume) > 0
