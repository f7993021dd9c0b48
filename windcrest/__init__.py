"""windcrest: wind-farm scenario analytics as Spark DataFrame jobs.

The package turns raw per-turbine scenario exports into a checked scenario
table, derives physics features, splits by layout without leakage, trains and
gates regression models with Spark ML, scores captured service calls (batch and
streaming), sweeps power curves and watches the prediction log for drift.

Layout:

* ``functions``  -- column expressions: contracts, array reductions, features,
  request parsing, statistics.
* ``sources``    -- readers and writers: Parquet tables, nested layouts, the
  JSON-lines prediction log, reports, the model registry, shared folders.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- the jobs a data team runs, each ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
