"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
Where a job's result can be stated in plain SQL, the module holds that SQL as
a constant next to the job; tests run it with DuckDB over the same Parquet
files and compare.
"""
