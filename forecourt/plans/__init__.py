"""Query entry points. Each plan is a function of ``(spark, folder)`` that returns a DataFrame.

``folder`` contains the input tables as ``<name>.parquet`` and may be a price store. Plans treat it
as read-only. Load and streaming plans work on a scratch copy in the shared folder.
"""
