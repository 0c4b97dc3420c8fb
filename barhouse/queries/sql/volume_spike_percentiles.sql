SELECT q[1] AS median, q[2] AS p75, q[3] AS p90, q[4] AS p95
FROM (SELECT quantile_cont(volume_spike_ratio, [0.5, 0.75, 0.9, 0.95]) AS q FROM ($volume_ratios))
