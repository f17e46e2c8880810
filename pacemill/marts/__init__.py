"""The ten data marts and the time series derived from them."""
