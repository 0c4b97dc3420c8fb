-- `target` after `batch` has been merged into it.
SELECT * FROM target ANTI JOIN batch USING (ticker, trade_date)
UNION ALL
SELECT * FROM batch
