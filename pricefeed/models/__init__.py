"""Models fitted to the quotes: forecasts, segments, price factors, regimes and anomaly scores."""
