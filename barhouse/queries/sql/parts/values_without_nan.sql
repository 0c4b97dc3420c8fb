if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
if(isnan(volume), NULL, volume) AS volume
