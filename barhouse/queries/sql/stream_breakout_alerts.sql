WITH trades AS (SELECT *, local_time::DATE AS trade_date FROM ($valid_trades)),
levels AS (
    SELECT day.ticker, day.trade_date,
        list_max(list(close ORDER BY bar.trade_date DESC)[:20]) AS high_20d
    FROM (SELECT DISTINCT ticker, trade_date FROM trades) AS day
    JOIN ($current_bars) AS bar ON bar.ticker = day.ticker AND bar.trade_date < day.trade_date
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT ticker, trade_date, trade_id, traded_at, price, high_20d
FROM trades JOIN levels USING (ticker, trade_date)
WHERE price >= high_20d * 0.99::DOUBLE
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY traded_at, trade_id) = 1
