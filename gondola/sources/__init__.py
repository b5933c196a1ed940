"""Reading, validating and storing data."""
