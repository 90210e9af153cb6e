"""Predefined queries. Each takes a SparkSession and a folder containing the tables in ``sources.tables``.

Queries that persist results also take a dedicated ``output`` folder, so later calls can reuse completed
work. If it is omitted, they use a scratch folder that lasts until the application exits.

Each ``*_sql`` module reimplements the corresponding PySpark module in DuckDB SQL; the tests compare their results.
"""
