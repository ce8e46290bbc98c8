"""Whole jobs: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet`` (see
``kapflow.sources.tables``). Jobs that write tables put them under the
session's shared folder (``kapflow.session.shared_dir``).
"""
