"""tillcast: retail sales analytics and demand forecasting as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   – declared schemas and readers/writers for the sales, stock and
  catalog tables, stage files, workbooks and the raw catalog feed;
* ``functions`` – column expressions (parsing, calendar parts, clipping, ...);
* ``operators`` – DataFrame-in, DataFrame-out building blocks (joins, profiles,
  aggregates, ordered windows, splits, catalog merges);
* ``ml``        – boosted-tree training, scoring and diagnostics on MLlib;
* ``plans``     – the end-to-end jobs, each taking a SparkSession and the folder
  holding the input tables;
* ``streaming`` – incremental loading and running totals with Structured Streaming.
"""

__version__ = "0.1.0"
