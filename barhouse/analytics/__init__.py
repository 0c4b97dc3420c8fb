"""Reports and indicators. Unless noted, the input is daily bars: one row per ticker and date."""
