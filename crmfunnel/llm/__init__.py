"""Operators that prepare text and embeddings for model training.

Each module holds one operator over DataFrames and a thin query function of
``(spark, source_dir)`` that applies it to a whole table.
"""
