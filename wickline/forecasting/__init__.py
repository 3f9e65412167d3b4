"""Fit, apply and evaluate forecasting models across all asset pairs."""
