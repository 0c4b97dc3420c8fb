WITH dates AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day
    FROM (SELECT DISTINCT trade_date FROM stock_prices)
), stakes AS (
    SELECT ticker, day AS picked, 0.2::DOUBLE / count(*) OVER (PARTITION BY day) AS stake
    FROM ($screener_backtest) JOIN dates USING (trade_date)
), held AS (
    SELECT ticker, day, sum(stake) AS weight
    FROM stakes JOIN dates ON day BETWEEN picked + 1 AND picked + 5
    GROUP BY ALL
), gains AS (
    SELECT ticker, day, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS gain
    FROM ($split_adjusted_prices) JOIN dates USING (trade_date)
    WHERE close > 0
), days AS (
    SELECT trade_date, count(weight) AS positions, coalesce(sum(weight), 0) AS invested,
        sum(abs(coalesce(weight, 0) - coalesce(previous, 0))) AS turnover,
        coalesce(sum(weight * gain), 0) AS portfolio_return
    FROM dates LEFT JOIN (
        FROM held
        FULL JOIN (SELECT ticker, day + 1 AS day, weight AS previous FROM held) USING (ticker, day)
    ) USING (day)
    LEFT JOIN gains USING (ticker, day)
    GROUP BY trade_date
)
SELECT *, (equity / max(equity) OVER (ORDER BY trade_date) - 1) * 100 AS drawdown
FROM (SELECT *, product(1 + portfolio_return) OVER (ORDER BY trade_date) AS equity FROM days)
