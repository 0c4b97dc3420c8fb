WITH bars AS ($extended_fact)
$mart_of_bars
