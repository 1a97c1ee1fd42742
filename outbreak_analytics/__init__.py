"""Spark-native analytics for daily outbreak case reports.

The library cleans raw report tables that arrive in four growing layouts,
merges them into one typed ``reports`` table and answers questions about it
(latest totals, rankings, growth between dates and across lockdown phases,
fatality and incidence statistics, trend series and data-quality audits).

Every public function builds a lazy Spark ``DataFrame``; nothing is collected
to the driver.  Jobs that take ``(spark, root)`` read the input tables from
``root`` (one ``<table>.parquet`` per table) and return their result.
"""

__all__ = ["schema"]
