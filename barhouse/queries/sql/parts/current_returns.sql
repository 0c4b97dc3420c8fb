WITH bars AS ($current_bars)
$returns_of_bars
