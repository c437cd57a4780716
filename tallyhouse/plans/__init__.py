"""Predefined queries. Each takes a SparkSession and an extract folder, and returns a DataFrame.

Queries that write tables use a scratch folder. To retain the tables, call the underlying
job with your own output folder.

The ``*_SQL`` constant next to a query is its equivalent in DuckDB SQL. It serves as the
query's specification, and the tests compare the two results.
"""
