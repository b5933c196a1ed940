"""Incremental table updates that rewrite only the partitions affected by new data."""
