(is_breakout_candidate = 1 AND is_volume_spike = 1 AND return_20d > 0.05 AND vol_20d < 0.5)
