"""DataFrame transformations that clean, merge, model and validate price data."""
