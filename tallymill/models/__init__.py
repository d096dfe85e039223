"""Lightweight models that are trained and applied on Spark."""
