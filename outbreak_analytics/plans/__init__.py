"""Analyses and jobs over the cleaned reports.

Each module offers DataFrame-level functions over ``reports`` and jobs taking
``(spark, root)`` that read the input tables under ``root``:
``cleaning`` (the cleaned table), ``questions`` (daily-report questions),
``trends`` (series and chart datasets), ``population`` (lookup joins and
recomputed metrics), ``quality`` (audits), ``statistics``, ``models``,
``etl`` (the load job and exports), ``status`` (current report per place) and
``incremental`` (batch-by-batch loading).
"""
