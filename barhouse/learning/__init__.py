"""Machine learning on price bars: two forecasting models, clustering and error scoring."""
