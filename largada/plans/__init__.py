"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a store or a directory of ``<table>.parquet`` data, and is treated as read-only.
"""
