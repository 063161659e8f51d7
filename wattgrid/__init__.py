"""Half-hourly electricity-market analytics on Spark.

Every public function takes and returns Spark DataFrames (or writes tables)
so that one plan covers all series, markets and sites at once.
"""

__all__ = ["session"]
