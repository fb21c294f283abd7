"""Batch jobs.

Each module exposes two interfaces: DataFrame transformations with explicit parameters, and query
entry points taking ``(spark, data_dir)`` that run them on a directory of Parquet tables with the
values in :mod:`tremorlake.settings`.
"""
