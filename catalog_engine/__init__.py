"""Spark-native catalog analytics and content-based recommendation.

The package turns stored crawl output of a title catalog into typed records,
cleans and validates them in batches or as a stream, splits them into a star
schema, computes report tables and recommends titles by TF-IDF cosine
similarity for many titles or users at once.

Layout:

* ``sources``   -- table readers with declared schemas, writers, versioned folders.
* ``functions`` -- column expressions (parsers, HTML text extraction, stop words).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs over a folder of tables, one per named query.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
