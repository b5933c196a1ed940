"""Warehouse models as DataFrame transformations: staging, star schema, features and marts."""
