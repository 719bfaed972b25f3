"""Whole jobs, each a function of ``(spark, folder)`` returning a DataFrame: ``extraction``,
``storage``, ``backfill``, ``collection``, ``classification`` and ``streams``.  Modules also hold
reference SQL (DuckDB) for jobs whose result follows from the tables.
"""
