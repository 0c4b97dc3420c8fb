SELECT ticker, count(*) AS observations,
    if(min(market) < max(market), regr_slope(daily_return, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(daily_return, market), NULL) AS alpha
FROM (
    SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM ($current_returns) WHERE daily_return BETWEEN -0.3 AND 0.5
)
GROUP BY ticker
HAVING observations >= 60
