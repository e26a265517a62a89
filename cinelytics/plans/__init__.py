"""End-to-end jobs: each reads the stored tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the tables as
``<name>.parquet``.  Where a job's result can be stated in plain SQL, the module holding it
also carries that SQL as a constant (DuckDB dialect, tables as views under their names), used
to check the job.
"""
