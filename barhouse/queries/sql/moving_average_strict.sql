SELECT ticker, trade_date, close,
    if(count(*) OVER w = 7, avg(close) OVER w, NULL) AS "7day_moving_average"
FROM ($current_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)
