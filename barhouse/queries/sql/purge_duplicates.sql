$current_bars
