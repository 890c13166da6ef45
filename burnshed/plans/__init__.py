"""Runnable batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; its settings are keyword arguments.
Jobs that publish files also take ``output_dir``, which defaults to a new directory on shared storage.
"""
