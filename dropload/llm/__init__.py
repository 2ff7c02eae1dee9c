"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface, and a thin
report function ``(spark, tables) -> DataFrame`` that applies it to a whole
table stored as Parquet.
"""
