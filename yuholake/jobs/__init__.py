"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw Parquet tables it needs from ``data_dir`` (one file or
folder per table, named ``<table>.parquet``) and returns a DataFrame; jobs
that land files or tables write them under the session's shared work folder.
"""
