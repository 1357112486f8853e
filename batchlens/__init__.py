"""batchlens: check, clean and summarise batches of tabular data on Apache Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` operators grouped by purpose:

* ``batchlens.functions``: column expressions (null tokens, safe casts, text parsing).
* ``batchlens.operators``: cleaning, profiling, comparison, period stacking, change
  feeds, exact quantile selection and skew-safe grouping.
* ``batchlens.sources``: landing-folder listings, CSV batches, table sinks and
  consume-once ingestion.
* ``batchlens.plans``: the delivery-records preset and the bronze, validation,
  silver and gold layers built from the operators.
* ``batchlens.streaming``: Structured Streaming jobs over courier status events.
* ``batchlens.jobs``: one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
