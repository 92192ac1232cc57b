"""Batch jobs that read from an input directory and write to an output directory.

Each job writes its results and returns a summary DataFrame. If no output directory is given, it
writes to a new one under ``spark.checkpoint.dir``.
"""
