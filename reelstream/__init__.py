"""reelstream: ratings analytics and collaborative filtering on Spark.

The library ingests a movie catalog, a rating history and a tagged message
feed (movies and ratings), computes rating reports, trains an ALS
recommender, and keeps keyed result tables current from batch jobs or
Structured Streaming micro-batches. Every step is a DataFrame transform so
that batch callers and ``foreachBatch`` callbacks share the same code.
"""

__version__ = "0.1.0"
