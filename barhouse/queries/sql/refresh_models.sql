WITH bars AS (
    SELECT * FROM stock_prices
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY run_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00',
            run_ts >= TIMESTAMPTZ '2026-06-16 00:00:00+00', run_ts DESC
    ) = 1
),
mart AS (FROM ($mart_of_bars) WHERE vol_20d IS NOT NULL AND avg_volume_20d IS NOT NULL)
SELECT ticker, trade_date, bars.close, bars.volume, metrics.daily_return, ma_10, ma_20, ma_50,
    return_20d, return_50d, vol_20d, is_breakout_candidate, momentum_rank
FROM bars
JOIN ($metrics_of_bars) AS metrics USING (ticker, trade_date)
LEFT JOIN mart USING (ticker, trade_date)
