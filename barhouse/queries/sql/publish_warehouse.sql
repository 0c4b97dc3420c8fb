SELECT 'before' AS stage, * FROM (
    WITH prices AS (FROM stock_prices), bars AS ($current_bars)
    $totals_of_tables
)
UNION ALL
SELECT 'after', * FROM (
    WITH prices AS ($daily_load),
    bars AS (
        FROM ($current_bars)
        UNION ALL
        FROM ($next_daily_batch) ANTI JOIN stock_prices USING (ticker, trade_date)
    )
    $totals_of_tables
)
