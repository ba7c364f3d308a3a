"""Preparing training text for language models: filtering, deduplication, redaction, mixing, packing and search."""
