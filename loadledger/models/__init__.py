"""Models trained on the time series and their revision history."""
