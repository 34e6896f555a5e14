"""Batch job entry points.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. ``data_dir`` contains
the tables defined in :mod:`ridegrid.sources.schemas`. Jobs that write output also accept an
``output_dir`` and write to a subdirectory named after the job. By default, output is written under
the session's ``spark.checkpoint.dir``.
"""
