"""Named analyses over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Analyses that write results also take an
``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
