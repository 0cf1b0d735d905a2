"""Batch jobs and reports over a directory of tables.

Every entry point takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take a ``workdir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
