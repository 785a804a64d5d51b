"""fxledger: a Spark warehouse for multi-currency transaction data.

The library stages transaction deliveries and versioned exchange rates, keeps
the latest rate version per grain, and builds a daily per-currency mart in
native and USD amounts with exact decimal arithmetic.  Date ranges of the mart
can be refreshed or backfilled idempotently; every run can be checked by
quality gates, profiled and summarised as report tables.

Layout:

* ``sources``   -- reading the input tables, the landed CSV feed and the
  warehouse tables the jobs write.
* ``functions`` -- column expressions (calendar days, text normalisation,
  money formatting, strict text parsing).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
  (latest-version selection, rate joins, mart aggregation, checks, as-of join,
  global numbering, exact group medians, cross-rate chaining).
* ``plans``     -- the named jobs and queries, each a function of
  ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the stateful jobs.
"""

__all__ = ["config", "schemas"]
