WITH splits AS (FROM ($effective_splits) WHERE ex_date <= DATE '2026-06-30')
SELECT ticker, trade_date, open / f AS open, high / f AS high, low / f AS low, close / f AS close,
    volume * f AS volume, f AS split_factor
FROM (
    SELECT *, (
        SELECT coalesce(product(ratio), 1) FROM splits
        WHERE splits.ticker = bar.ticker AND ex_date > bar.trade_date
    ) AS f
    FROM ($current_bars) AS bar
)
