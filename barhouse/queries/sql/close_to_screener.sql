WITH bars AS (
    FROM ($current_bars)
    UNION ALL
    FROM ($next_daily_batch) ANTI JOIN stock_prices USING (ticker, trade_date)
),
mart AS ($mart_of_bars),
today AS (SELECT DATE '2026-07-01')
SELECT *, (SELECT count(*) FROM ($checks_of_mart) WHERE failures > 0)::INT AS failed_checks
FROM ($screen_of_mart)
