"""Preparation of training text for language models: filters, deduplication, scoring and encoding."""
