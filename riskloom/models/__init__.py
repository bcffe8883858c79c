"""Spark training, persistence, batch scoring and explanation for the three models."""
