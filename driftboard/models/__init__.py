"""Spark MLlib models trained on the arrival feed."""
