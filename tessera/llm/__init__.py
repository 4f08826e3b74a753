"""Operators of a training-data pipeline for language models.

Each module holds one operator over a table of documents (or pages) and a
query function of ``(spark, root)`` that applies it to whole tables. Nothing
else in the library imports this package.
"""
