"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that also write results accept an ``output`` directory, defaulting to a temporary one.

Where a query can be expressed in SQL, the sibling ``_sql`` module defines the equivalent DuckDB
statement under the query's name in upper case. The tests compare the two results.
"""
