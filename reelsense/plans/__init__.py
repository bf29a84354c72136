"""Whole jobs.  Each public job function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs with side outputs write them under a fresh run folder of the shared
work folder (see ``reelsense.session``).
"""
