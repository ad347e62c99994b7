"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write data use
a new subdirectory of the cluster's shared checkpoint directory. If a query can be expressed in SQL,
the sibling ``*_sql`` module defines the DuckDB equivalent under the query's name in uppercase.
"""
