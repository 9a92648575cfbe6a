"""Training runs and backtests."""
