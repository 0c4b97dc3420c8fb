WITH target AS (FROM stock_prices), batch AS ($next_daily_batch)
$upserted
