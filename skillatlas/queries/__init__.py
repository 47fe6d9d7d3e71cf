"""Built-in reports. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<table>.parquet``. Reports that write output use a new
temporary directory under ``spark.checkpoint.dir``; to choose the output path, call the underlying
job directly. Each ``*_sql`` module contains DuckDB reference queries for the corresponding report
module, and the tests compare their results.
"""
