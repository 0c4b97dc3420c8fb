SELECT ticker, period, date_trunc(period, trade_date)::DATE AS period_start,
    arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, trade_date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ($current_bars))
GROUP BY ALL
