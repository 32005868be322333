"""Domain-specific sentiment lexicons on Spark.

The library learns one sentiment lexicon per product category from rated
reviews and measures how well every lexicon classifies the reviews of every
category.  Every step is a lazy ``DataFrame -> DataFrame`` function built from
native Spark expressions, and categories are data: one plan handles all of
them at once.

Sub-packages:

* ``functions`` - column expressions (text cleaning, review keys, metrics).
* ``sources``   - readers and writers for tables, manifests, landed JSON lines
  and stored lexicon files.
* ``operators`` - the transformations: prepare, split, train, score, evaluate,
  report.
* ``plans``     - batch jobs that chain the operators and store their results,
  plus one ``(spark, tables_dir)`` function per published query.
* ``streaming`` - Structured Streaming versions of ingest and scoring.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
