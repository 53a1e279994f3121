"""Distributed diagnostics and forecasting for monthly time series.

Every function takes a long-format table with the series ``keys``, ``premium_month`` and
``premium``, one row per series and month. Series length is bounded by the calendar, so the data
is partitioned by series and each series is processed within a single partition.
"""
