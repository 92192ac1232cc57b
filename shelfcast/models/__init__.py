"""Forecasting models, validation, tuning and prediction explanations."""
