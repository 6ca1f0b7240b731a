"""Queries over the feeds: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``).
"""
