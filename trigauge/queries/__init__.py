"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, sf_dir)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
The tests compare the results of the two.
"""
