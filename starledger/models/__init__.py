"""Lightweight, deterministic models for imputing missing values in the star schema and forecasting sales."""
