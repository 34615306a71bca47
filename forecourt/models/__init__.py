"""Models fitted on the price history: forecasts, price levels and behaviour segments."""
