"""dimsmith: keep an online shop's dimension tables in step with its database change stream.

Change records of many source tables arrive on one topic. A routing-rule table, itself a
change stream, says which source tables feed which dimension table and which columns to
keep. The library parses the records, routes each one to the rule in force when it
arrived, prunes its payload, and upserts the result by primary key into one table per
target. Every step is a DataFrame transform, so the same code serves batch backfills and
Structured Streaming micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
