"""End-to-end jobs and reports.

Each public function named like a report takes ``(spark, tables)``, where
``tables`` is the folder holding the input tables as ``<name>.parquet``, and
returns a DataFrame.  ``build_*`` functions take DataFrames and are what the
``run_*`` jobs (which also write their outputs) are made of.
"""
