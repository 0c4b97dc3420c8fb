SELECT ticker, trade_date, min(price) AS traded_low, max(price) AS traded_high, low, high,
    CASE
        WHEN low IS NULL OR high IS NULL THEN 'no_range'
        WHEN bool_and(price BETWEEN low * 0.999::DOUBLE AND high * 1.001::DOUBLE) THEN 'inside'
        ELSE 'outside'
    END AS verdict
FROM (SELECT *, local_time::DATE AS trade_date FROM ($valid_trades))
LEFT JOIN ($current_bars) USING (ticker, trade_date)
WHERE local_time::TIME >= TIME '09:30' AND local_time::TIME < TIME '16:00'
GROUP BY ticker, trade_date, low, high
