WITH kept AS (FROM ($current_bars) WHERE close > 0),
peaks AS (
    SELECT ticker, trade_date AS peak_date, close AS peak_close,
        lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS recovery_date
    FROM (FROM kept QUALIFY close = max(close) OVER (PARTITION BY ticker ORDER BY trade_date))
)
SELECT peaks.ticker, peak_date, peak_close,
    first(trade_date ORDER BY close, trade_date) AS trough_date, min(close) AS trough_close,
    (min(close) - peak_close) / peak_close * 100 AS max_drawdown,
    count(*) AS bars_under_water, recovery_date
FROM peaks
JOIN kept ON kept.ticker = peaks.ticker
    AND trade_date > peak_date AND trade_date < coalesce(recovery_date, DATE 'infinity')
GROUP BY peaks.ticker, peak_date, peak_close, recovery_date
HAVING max_drawdown <= -5
