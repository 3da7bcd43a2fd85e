"""rarebal: distributed preparation and modelling of tables with a rare binary outcome.

The package is organised by what a module does:

* ``functions``  column expressions (missing-cell rule, text-to-number rules, keyed randomness,
  array helpers) that stay inside Spark's JVM code generation;
* ``sources``    CSV and Parquet readers and writers, including a staged replace of a stored table;
* ``operators``  DataFrame-to-DataFrame building blocks: profiling, cleaning, rebalancing, splitting,
  deduplication, validation, category encoding, classifiers and PCA;
* ``plans``      the jobs of the stroke-risk study, each a function of ``(spark, data_dir)``;
* ``streaming``  Structured Streaming versions of the ingest, profiling and scoring jobs.

Nothing in the package collects a table to the driver: only class counts, category level lists and
fitted model parameters (all bounded in size, and checked) leave the executors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
