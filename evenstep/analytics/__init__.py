"""Analytics for regularly sampled time series."""
