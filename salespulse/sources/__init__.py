"""Inputs: the project's tables and the raw CSV export lines."""
