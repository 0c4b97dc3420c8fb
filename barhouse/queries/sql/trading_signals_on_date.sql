FROM ($all_trading_signals) WHERE trade_date = DATE '2026-02-19'
