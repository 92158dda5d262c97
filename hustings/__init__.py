"""hustings: regional political-sentiment analytics on Spark DataFrames.

The package reads post collections, selects posts by party terms, dates and
place, reduces electoral-district points to search circles, scores text with a
sentiment lexicon, tallies labels per region and party, picks winners, counts
words and produces map tables.  Every operator is a DataFrame -> DataFrame or
Column -> Column function; the ``plans`` package composes them into the named
jobs that read a folder of tables.

Layout:

* ``sources``   -- table readers with explicit schemas, CSV / JSON / text sinks.
* ``functions`` -- column expressions: text normalisation, tokens, polarity,
  haversine distance, colour scale, hashtag parsing.
* ``operators`` -- DataFrame operators: filters, party tagging, sentiment
  tallies, winners, word counts, geometry joins, sampling, vote tallies.
* ``plans``     -- the named jobs, one function ``(spark, data_dir)`` each.
* ``streaming`` -- Structured Streaming jobs over post files as they arrive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
