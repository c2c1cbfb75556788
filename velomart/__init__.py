"""Retail sales, stock and customer analytics on Spark DataFrames.

The package turns the raw exports of a multi-store retailer (orders, order
lines, catalogue, stock counts, customers and three change feeds) into typed
tables, reports, integrity checks and incrementally maintained results.

Layout:

* ``functions`` -- column expressions shared by every job (date text parsing,
  exact money arithmetic and rounding rules).
* ``sources`` -- readers with declared schemas, CSV catalogue exports and the
  change-feed intake.
* ``operators`` -- the DataFrame transformations: reports, derived columns,
  integrity checks, change rules and stock allocation.
* ``plans`` -- ready-to-run jobs that read a data folder, apply operators and
  write their result tables.
* ``streaming`` -- Structured Streaming jobs that keep results current while
  change events arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
