"""Thresholds, forecasts and risk scores learned from historical sales."""
