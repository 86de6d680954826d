"""Every job and report as a function ``(spark, data_dir) -> DataFrame``, with default settings.

``data_dir`` holds the input tables as ``<name>.parquet`` and is treated as read-only. Jobs that
write output run against a fresh warehouse under ``spark.checkpoint.dir``, streams are drained, and
the result is read back from the job's output.

Where a result can be expressed in SQL, a ``..._SQL`` constant next to the function holds the
equivalent DuckDB query as an independent check.
"""
