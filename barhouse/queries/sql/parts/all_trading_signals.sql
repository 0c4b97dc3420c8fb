SELECT ticker, trade_date, close, volume,
    avg(close) OVER (w ROWS 19 PRECEDING) AS ma_20,
    round((close - ma_20) / nullif(ma_20, 0) * 100, 2) AS pct_from_m20,
    round(stddev_samp(daily_return) OVER (w ROWS 29 PRECEDING) * 100, 2) AS vol_30_pct,
    round((close - max(close) OVER w) / nullif(max(close) OVER w, 0) * 100, 2) AS drawdown,
    avg(volume) OVER (w ROWS 19 PRECEDING) AS avg_vol_20,
    volume / nullif(avg_vol_20, 0) AS vol_ratio
FROM ($current_returns)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY count(*) OVER w >= 30 AND vol_30_pct IS NOT NULL
    AND pct_from_m20 > 0 AND drawdown > -5 AND vol_ratio > 1.5
