"""ferry: convert Parquet uploads to JSON Lines on Spark and keep account of the work.

The package is organised the way a Spark job is written:

* ``sources``   -- reading the service's tables and payload files
* ``functions`` -- Column expressions (keys, times, sizes, names)
* ``operators`` -- DataFrame -> DataFrame building blocks (ledger fold, runs,
  output listings, conversion, checks)
* ``plans``     -- complete jobs over a folder of tables, each ``(spark, root)``
* ``streaming`` -- Structured Streaming versions of the ledger and conversion
"""

__version__ = "0.1.0"
