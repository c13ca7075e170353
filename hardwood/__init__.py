"""hardwood: basketball box-score and play-by-play analytics on Spark.

The library lands stats-feed data into season-partitioned tables, stages it
incrementally, flags possessions with window functions, ranks teams into
standings and runs data-quality checks, all as DataFrame and Structured
Streaming jobs.

Layout:

- ``functions``: Column expressions (season labels, clock parsing, play points).
- ``sources``: readers for the raw feeds and the landed file layouts.
- ``sinks``: partition-aware writers and incremental-load helpers.
- ``operators``: DataFrame -> DataFrame transformations (staging, possessions,
  standings, game and play analytics, quality checks, ratings).
- ``plans``: end-to-end jobs that take ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
