"""basketlake: an online shop's data platform on Apache Spark.

The package lands raw shop loads (customers, products, campaigns, orders,
campaign attribution, page events and raw order CSV files), cleanses and
validates them into one current row per business key (silver), enriches the
facts, and computes the shop's KPIs (gold): revenue, marketing return on
investment, customer lifetime value, conversion, average order value and
repeat purchase rate.  It also generates reproducible synthetic shop data,
processes loads incrementally and as streams, and serves SQL over the
published tables.

Layout:

* ``functions``  column expressions (id normalisation, money, pages, draws)
* ``operators``  table-level building blocks (latest version, rule checks,
  ranked top-k, change periods, connected components, sessions)
* ``sources``    readers and writers (landed Parquet, CSV by header, feeds,
  published table versions)
* ``plans``      the shop's jobs: silver, enrichment, gold, quality,
  history, incremental merges, generators, estimates and models
* ``streaming``  Structured Streaming jobs over landing folders
* ``jobs``       one ``(spark, root) -> DataFrame`` entry point per job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
