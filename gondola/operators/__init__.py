"""Reusable DataFrame operators that never shuffle an unbounded group to a single task."""
