"""Whole-report plans: the weekly report, its summary document and audit counts."""
