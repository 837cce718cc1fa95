"""Operators for preparing large text corpora as language-model training data.

Each module holds one operator over Spark DataFrames, and a short query
function ``(spark, source_dir)`` that applies it to a whole table of
``<source_dir>/<table>.parquet``.
"""
