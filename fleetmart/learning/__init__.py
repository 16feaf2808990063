"""Prediction, forecasting, clustering and anomaly detection on historical operations data."""
