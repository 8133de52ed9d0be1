"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations and job functions that take a Spark session and the directory
of the landed tables. Jobs that write output also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
