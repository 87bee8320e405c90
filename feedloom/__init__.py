"""feedloom: Spark jobs for trade feeds, phrase feeds and keyed daily time series.

The package is organised by what a module holds:

* ``sources``   readers for the stored tables and feeds, and seeded generators
* ``functions`` column expressions (decoding, ids, tokens, checksums)
* ``operators`` DataFrame-to-DataFrame building blocks
* ``streaming`` Structured Streaming jobs over the feeds
* ``plans``     end-to-end jobs that take a folder of tables and return a result
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
