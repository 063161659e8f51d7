"""Readers of landed tables and raw service responses."""
