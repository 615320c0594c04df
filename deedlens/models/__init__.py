"""Statistical models of the market: price indices, valuation, forecasts and segments."""
