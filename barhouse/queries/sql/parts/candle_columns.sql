first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
last(price ORDER BY traded_at, trade_id) AS close, sum(shares)::BIGINT AS volume, count(*) AS trades
