SELECT ticker, trade_date,
    round((close - open) / nullif(open, 0) * 100, 2) AS "returns",
    row_number() OVER (PARTITION BY trade_date ORDER BY "returns" DESC NULLS LAST, ticker)::INT
        AS rank
FROM ($current_bars)
QUALIFY rank <= 3 AND "returns" >= 5
