"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents and the query that
applies it to ``<folder>/documents.parquet``. Operators read only the columns
they name, so other columns of the input may carry any name.
"""
