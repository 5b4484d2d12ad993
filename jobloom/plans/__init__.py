"""End-to-end jobs. Each takes ``(spark, data_dir)``: the folder holding the input
tables as ``<name>.parquet``; each returns its result as a DataFrame."""
