"""Spark ML models trained on the flight network."""
