"""Complete jobs over a folder of the service's tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables (``job_changes.parquet``, ``api_calls.parquet`` ...).
Jobs that must also write (a converted folder, a table, a quarantine) write
below the shared folder named by ``spark.checkpoint.dir`` and return what they
wrote, read back. Where a job's result can be stated in SQL, the SQL sits beside
it as a constant ending in ``_SQL``; it runs on DuckDB with the tables
registered as views under their names and serves as an independent check.
"""
