-- The feature mart over `bars`, from explicit lists of each row's earlier values.
SELECT ticker, trade_date, close, volume, prev_close, daily_return,
    close / nullif(closes[-5], 0) - 1 AS return_5d,
    close / nullif(closes[-20], 0) - 1 AS return_20d,
    close / nullif(closes[-50], 0) - 1 AS return_50d,
    list_stddev_samp(moves) AS vol_20d,
    list_avg(volumes) AS avg_volume_20d,
    list_max(closes[-20:]) AS high_20d,
    close / nullif(high_20d, 0) AS pct_of_20d_high,
    ((volume > avg_volume_20d) IS TRUE)::INT AS is_volume_spike,
    ((is_volume_spike = 1 AND close >= high_20d * 0.99::DOUBLE AND return_20d > 0) IS TRUE)::INT
        AS is_breakout_candidate,
    row_number() OVER (PARTITION BY trade_date ORDER BY return_20d DESC NULLS LAST, ticker)::INT
        AS momentum_rank
FROM (
    SELECT *,
        list(close) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS closes,
        list(daily_return) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS moves,
        list(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS volumes
    FROM ($returns_of_bars)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
QUALIFY return_50d IS NOT NULL
