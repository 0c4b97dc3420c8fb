WITH bars AS ($current_bars)
$mart_of_bars
