"""Grouped daily forecasting: one series per group, fit and forecast inside executors."""
