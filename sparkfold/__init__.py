"""sparkfold: keyed record collections, value profiles, text counts and sparse
matrix products as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames.  The ``plans``
modules wire operators to Parquet tables under a root folder, and the
``streaming`` modules run the same logic incrementally with Structured
Streaming.
"""

__all__ = ["session"]
