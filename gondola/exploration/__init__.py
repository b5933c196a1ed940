"""Exploratory profiling of the star schema and validation of the engineered features."""
