"""Predefined jobs. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the catalog tables and the inventory as `<table>.parquet`. A plan loads them, supplies
policy defaults, which keyword arguments can override, and calls the rest of the library. No plan
modifies `data_dir`: output is written to a new directory, by default under `spark.checkpoint.dir`.
"""
