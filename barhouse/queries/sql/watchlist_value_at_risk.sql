WITH days AS (
    SELECT list_id, trade_date, count(*) AS members, avg(daily_return) AS list_return
    FROM ($current_returns) JOIN (SELECT DISTINCT * FROM watchlist) ON ticker = tickers
    WHERE daily_return > -1
    GROUP BY ALL
), estimated AS (
    SELECT *, list_sort(list(list_return) OVER w)[:5] AS worst
    FROM days
    WINDOW w AS (
        PARTITION BY list_id ORDER BY trade_date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER w = 100
)
SELECT * EXCLUDE (worst), -worst[5] AS value_at_risk, -list_avg(worst) AS expected_shortfall,
    worst[5] - list_return > 1e-9 AS breach,
    avg(breach::INT) OVER (PARTITION BY list_id ORDER BY trade_date) AS breach_rate
FROM estimated
