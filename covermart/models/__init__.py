"""Prediction and estimation models, trained and applied with Spark."""
