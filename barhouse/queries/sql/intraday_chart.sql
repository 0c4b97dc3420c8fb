WITH trades AS (
    FROM ($valid_trades) WHERE local_time::TIME >= TIME '09:30' AND local_time::TIME < TIME '16:00'
),
traded AS (
    SELECT ticker, time_bucket(INTERVAL 5 MINUTE, local_time) AS slot, $candle_columns,
        sum(price * shares) AS turnover
    FROM trades GROUP BY ALL
),
slots AS (
    SELECT ticker, day, unnest(range(min(slot), day + TIME '16:00', INTERVAL 5 MINUTE)) AS slot
    FROM (SELECT *, slot::DATE AS day FROM traded) GROUP BY ticker, day
)
SELECT ticker, timezone('America/New_York', slot) AS candle_start,
    coalesce(open, carried) AS open, coalesce(high, carried) AS high, coalesce(low, carried) AS low,
    carried AS close, coalesce(volume, 0) AS volume, coalesce(trades, 0) AS trades, vwap
FROM (
    SELECT *, last_value(close IGNORE NULLS) OVER w AS carried,
        sum(turnover) OVER w / sum(volume) OVER w AS vwap
    FROM slots LEFT JOIN traded USING (ticker, slot)
    WINDOW w AS (PARTITION BY ticker, day ORDER BY slot)
)
