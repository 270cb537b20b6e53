"""Complete jobs. Each query function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the feed's tables as ``<name>.parquet``.
"""
