"""playlake: daily song-play reporting on Spark.

The package turns raw play events ("spins") and listener snapshots into the
row-level delivery dataset and its grouped reports, checks data quality,
converts landed text files to Parquet, lands batches incrementally and builds
sampled, pseudonymised test datasets.  Every job is a composition of Spark
DataFrame operations; Python only wires plans together.

Layout:

* ``sources``   -- table readers, text parsing and file writers
* ``functions`` -- column expressions (labels, time formats, seeded draws)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- whole jobs that take ``(spark, root)`` and return a DataFrame
* ``streaming`` -- Structured Streaming versions of the daily jobs
"""

__all__ = ["session"]
