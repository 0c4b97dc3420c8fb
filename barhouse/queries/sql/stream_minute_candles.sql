SELECT ticker, date_trunc('minute', traded_at) AS candle_start, $candle_columns,
    count(*) FILTER (reported_at > traded_at + INTERVAL 60 SECOND) AS late_trades
FROM ($valid_trades)
GROUP BY ALL
