$trading_signals_latest
