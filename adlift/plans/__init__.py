"""Runnable jobs: each reads the exports (and parameter tables) from a folder
of Parquet tables and returns its result as a DataFrame.

A folder holds ``facebook_ads.parquet``, ``google_ads.parquet``,
``tiktok_ads.parquet`` and the parameter tables ``cpa_targets.parquet``,
``reallocation_scenarios.parquet`` and ``scale_scenarios.parquet``.
"""
