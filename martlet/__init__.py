"""martlet: a retail sales warehouse built from CSV exports, on Spark.

The package turns the raw exports of an online marketplace (customers,
orders, order lines, payments, reviews, products, sellers and a category
translation table) into a checked dimensional model of five dimensions and
three facts, and runs sales, delivery and review analytics over them.

Sub-packages:

* ``functions`` -- Column-level helpers: content-hash surrogate keys,
  projections, overrides and text normal forms.
* ``operators`` -- DataFrame operators: lookup and enrichment joins,
  new-row anti-joins, de-duplication, version picking and data checks.
* ``sources`` -- landing-folder listing, lake snapshots, CSV reading,
  raw-table loading and table writers.
* ``plans`` -- the dimensional models, incremental materialisation, the
  whole warehouse build and the analytic reports.
* ``streaming`` -- Structured Streaming jobs over arriving export files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
