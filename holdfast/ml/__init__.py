"""Spark ML pipeline stages and hyperparameter tuning."""
