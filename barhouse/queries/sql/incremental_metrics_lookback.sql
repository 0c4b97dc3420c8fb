WITH target AS (WITH bars AS ($earlier_fact) $metrics_of_bars),
batch AS (WITH bars AS ($lookback_slice) $metrics_of_bars)
$upserted
