"""ledgerline: business-operations analytics as Spark jobs.

Four workloads, each a set of DataFrame operators plus the jobs that chain them:

* revenue pacing by working day against budget and the best earlier year, with a
  month-end forecast (``plans.pacing``);
* capacity-aware assignment of won deals to account managers (``plans.deals``);
* reconciliation and repair of derived event views (``plans.reconcile``);
* grouped A/B test statistics and sample-size planning (``plans.experiments``).

Operators take and return DataFrames (or Columns in ``functions``); jobs read
tables from a folder of Parquet files and return the result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
