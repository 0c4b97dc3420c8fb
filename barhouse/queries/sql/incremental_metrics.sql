WITH bars AS ($extended_fact)
$metrics_of_bars
