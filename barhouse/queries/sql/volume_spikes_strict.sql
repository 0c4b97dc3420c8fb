FROM ($volume_ratios) WHERE volume_spike_ratio > 1.85
