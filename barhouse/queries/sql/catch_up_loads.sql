WITH target AS (FROM stock_prices), runs AS ($pending_runs), batch AS ($batch_of_runs)
$upserted
