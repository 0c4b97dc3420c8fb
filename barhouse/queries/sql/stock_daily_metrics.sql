WITH bars AS ($current_bars)
$metrics_of_bars
