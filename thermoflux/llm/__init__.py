"""Operators for preparing language-model training text, on the same Spark session as the study jobs."""
