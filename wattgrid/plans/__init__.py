"""Whole jobs: each reads the landed tables under a folder and returns a DataFrame.

Every job function takes ``(spark, base_dir, ...)``; ``base_dir`` holds one
Parquet folder per landed table (``zone_demand.parquet`` and so on).
"""
